"""Table comparison that accepts small differences in a decimal column.

Rows pair when all other columns are equal and the decimals are close.  Which
rows can pair depends on their order, so equal rows are counted first, and
groups are cut where a gap between values is too wide for any pair.  Most
groups then pair completely, which their counts and extremes tell.  Only the
rest is paired one by one, in a pass that keeps just the rows within reach.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_ledger.operators.compare import assert_same_schema, expand_copies


def tolerant_table_diff(
    left: DataFrame, right: DataFrame, value: str, atol: float = 1e-8, rtol: float = 1e-5, side: str = "side"
) -> DataFrame:
    """Rows without a partner in the other table, as multisets.

    A left value a and a right value b are close when
    ``|a - b| <= atol + rtol * |b|``.  Left rows take partners in ascending
    order, each the lowest free right row that is close; no other pairing
    leaves fewer rows.  NULL, NaN and infinite values pair only with their
    equals.  Differing schemas raise ValueError.
    """
    assert_same_schema(left, right)
    if not (0 <= atol < math.inf and 0 <= rtol < 1):
        raise ValueError("tolerances must not be negative, and the relative one must be below 1")
    cols = left.columns
    exact = [c for c in cols if c != value]
    v = F.col(value)
    tagged = left.withColumns({"_left": F.lit(1), "_right": F.lit(0)}).unionByName(
        right.withColumns({"_left": F.lit(0), "_right": F.lit(1)})
    )
    counts = tagged.groupBy(*cols).agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
    finite = F.coalesce(F.abs(v) < F.lit(math.inf), F.lit(False))
    others = counts.where(~finite).select(*cols, (F.col("_left") - F.col("_right")).alias("_d")).where("_d <> 0")

    grouped = _cut_at_gaps(counts.where(finite), exact, value, atol, rtol)
    in_run = Window.partitionBy(*exact, "_run")
    lefts, rights = F.when(F.col("_left") > 0, v), F.when(F.col("_right") > 0, v)
    low_left, high_left = F.min(lefts).over(in_run), F.max(lefts).over(in_run)
    low_right, high_right = F.min(rights).over(in_run), F.max(rights).over(in_run)
    all_pair = (
        (F.sum("_left").over(in_run) == F.sum("_right").over(in_run))
        & (F.abs(low_left - high_right) <= atol + rtol * F.abs(high_right))
        & (F.abs(high_left - low_right) <= atol + rtol * F.abs(low_right))
    )
    open_runs = grouped.withColumn("_all_pair", F.coalesce(all_pair, F.lit(False))).where("not _all_pair")
    schema = T.StructType([*(T.StructField(f.name, f.dataType) for f in left.schema), T.StructField("_d", T.LongType())])
    unpaired = (
        open_runs.select(*cols, "_run", "_left", "_right")
        .repartition(*exact, "_run")
        .sortWithinPartitions(*exact, "_run", value)
        .mapInArrow(_pair_in_order([*exact, "_run"], cols, value, atol, rtol), schema)
    )
    return expand_copies(unpaired.unionByName(others), cols, side)


def _cut_at_gaps(counts: DataFrame, exact: list[str], value: str, atol: float, rtol: float) -> DataFrame:
    """Number the runs of values within which rows can pair, as ``_run``.

    Values fall into bins about 1% wide.  A group has a bounded number of
    bins, so only the bins are put in order, never all rows of a group.
    """
    v = F.col(value)
    reach = F.when(F.col("_right") > 0, atol + rtol * F.abs(v)).otherwise(0.0)
    size = F.floor(F.log1p(F.least(F.abs(v), F.lit(1e300)) * 1e6) * 100)
    binned = counts.withColumn("_bin", (F.signum(v) * size).cast("long"))
    bins = binned.groupBy(*exact, "_bin").agg(F.min(v - reach).alias("_low"), F.max(v + reach).alias("_high"))
    along = Window.partitionBy(*exact).orderBy("_bin")
    reached = F.max("_high").over(along.rowsBetween(Window.unboundedPreceding, -1))
    reaching = F.min("_low").over(along.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    opened = bins.withColumn("_opens", F.when(F.coalesce(reaching > reached, F.lit(True)), F.col("_bin")))
    runs = opened.select(
        *[F.col(c).alias(f"_key_{i}") for i, c in enumerate(exact)],
        F.col("_bin").alias("_of_bin"),
        F.last("_opens", ignorenulls=True).over(along).alias("_run"),
    )
    same = F.col("_bin") == F.col("_of_bin")
    for i, c in enumerate(exact):
        same &= F.col(c).eqNullSafe(F.col(f"_key_{i}"))
    return binned.join(runs, same).select(*counts.columns, "_run")


def _pair_in_order(group: list[str], cols: list[str], value: str, atol: float, rtol: float) -> Callable:
    """Pair the sorted rows of each group; what remains has its count as ``_d``, negative on the right.

    Only rows of one side wait at any time, and one that is out of reach of
    the next row of the other side is out of reach of all later ones.
    """

    def close(a: float, b: float) -> bool:
        return abs(a - b) <= atol + rtol * abs(b)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, schema = None, deque(), None
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(c) for c in cols), pa.field("_d", pa.int64())])
            left_over = []
            for row in batch.to_pylist():
                key = repr([row[c] for c in group])
                if key != current:
                    left_over += waiting
                    current, waiting = key, deque()
                for sign, n in ((1, row["_left"]), (-1, row["_right"])):
                    while n and waiting and waiting[0]["_d"] * sign < 0:
                        first = waiting[0]
                        a, b = (row[value], first[value]) if sign > 0 else (first[value], row[value])
                        if not close(a, b):
                            left_over.append(waiting.popleft())
                            continue
                        paired = min(n, abs(first["_d"]))
                        n -= paired
                        first["_d"] += sign * paired
                        if not first["_d"]:
                            waiting.popleft()
                    if n:
                        waiting.append({**{c: row[c] for c in cols}, "_d": sign * n})
            yield pa.RecordBatch.from_pylist(left_over, schema=schema)
        if waiting:
            yield pa.RecordBatch.from_pylist(list(waiting), schema=schema)

    return pair
