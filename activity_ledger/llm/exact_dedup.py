"""Exact duplicates by sorting the texts.

Sampled splitters deal the texts into ranges, each range is sorted (on disk
where it must be), and equal texts then stand next to each other, where one
full comparison with the neighbour finds them.

The ranges are cut on a short key: the start of the text, its 64-bit hash and
the document's id.  So the splitters stay small whatever the length of the
texts, and a text that a third of all documents share spreads over many
ranges.  Such a group is one run in each of its ranges; the runs of a text are
put together again from a table with one row per run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from activity_ledger.llm.tables import keep

PREFIX = 32


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted range."""
    part, run, last, digest = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        texts = batch.column("text")
        head = np.ones(n, bool)
        head[0] = texts[0].as_py() != last
        head[1:] = pc.not_equal(texts.slice(1), texts.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        digests = [] if head[0] else [digest]
        digests += [hashlib.sha256(texts[int(i)].as_buffer()).hexdigest() for i in np.flatnonzero(head)]
        nth = np.cumsum(head)
        yield pa.RecordBatch.from_pydict(
            {
                "doc": batch.column("doc"),
                "id": batch.column("id"),
                "range": pa.array(np.full(n, part, np.int32)),
                "run": pa.array(run + nth),
                "head": pa.array(head),
                "text_sha256": pa.array(digests).take(pa.array(nth - int(head[0]))),
            }
        )
        run, last, digest = run + int(nth[-1]), texts[n - 1].as_py(), digests[-1]


def sort_texts(
    docs: DataFrame,
    text: Column,
    *,
    key: str = "doc_id",
    keep_largest: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """Sort documents by text and number the runs of equal texts.

    Returns per input row: ``doc`` (the row as a struct, or those of its
    columns named by ``carry``), ``id``, the ``range``
    it was sorted in, its ``run`` there, whether it is the run's ``head``, and
    ``text_sha256`` of the compared text.  ``text`` is the normalised text to
    compare; NULL counts as empty.  Within a run the document to keep comes
    first; rows without an id come last.
    """
    by_id = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    value = F.coalesce(text, F.lit(""))
    keyed = docs.select(
        F.struct(*(carry or ["*"])).alias("doc"),
        F.col(key).cast("long").alias("id"),
        F.substring(value, 1, PREFIX).alias("prefix"),
        F.xxhash64(value).alias("hash"),
        value.cast("binary").alias("text"),
    )
    ranges = keyed.repartitionByRange("prefix", "hash", by_id).sortWithinPartitions("prefix", "hash", "text", by_id)
    schema = StructType(
        [
            keyed.schema["doc"],
            StructField("id", LongType()),
            StructField("range", IntegerType()),
            StructField("run", LongType()),
            StructField("head", BooleanType()),
            StructField("text_sha256", StringType()),
        ]
    )
    return keep(ranges.select("doc", "id", "text").mapInArrow(_compare_neighbours, schema), "sorted-texts")


def copy_groups(in_order: DataFrame) -> DataFrame:
    """Give each row of ``sort_texts`` its group of equal texts.

    Adds ``keep_id`` (the id of the row that stays), ``group_size`` and
    ``kept``, which holds for exactly one row of a group, also when rows with
    the same id repeat.
    """
    runs = in_order.groupBy("range", "run").agg(
        F.min("text_sha256").alias("text_sha256"),
        F.count("*").alias("size"),
        F.max(F.when(F.col("head"), F.col("id"))).alias("head_id"),
    )
    text = Window.partitionBy("text_sha256")
    groups = runs.select(
        "range",
        "run",
        F.first("head_id").over(text.orderBy("range", "run")).alias("keep_id"),
        F.sum("size").over(text).alias("group_size"),
        (F.row_number().over(text.orderBy("range", "run")) == 1).alias("first_run"),
    )
    return in_order.join(groups, ["range", "run"]).select(
        "doc", "id", "keep_id", "group_size", (F.col("head") & F.col("first_run")).alias("kept"), "text_sha256"
    )


def distinct_texts(in_order: DataFrame) -> DataFrame:
    """The documents that stay, one per text, as they came in.

    Only a text that continues from one range into the next has more than one
    run head, so the broadcast table has at most one row per range.
    """
    heads = in_order.where("head")
    divided = (
        heads.groupBy("text_sha256")
        .agg(F.min("range").alias("first_range"), F.count("*").alias("runs"))
        .where("runs > 1")
        .select("text_sha256", "first_range")
    )
    return (
        heads.join(F.broadcast(divided), "text_sha256", "left")
        .where("first_range is null or first_range = range")
        .select("doc.*")
    )
