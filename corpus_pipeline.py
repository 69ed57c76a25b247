"""From raw documents to a training mix.

Each stage takes what the one before it kept, as a table with the columns of
``documents``, and its decisions take effect: rejected documents are gone from
its result.  The last stage returns the mix itself, in which a document is
repeated as often as the mix reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_ledger.llm import decontamination, exact_dedup, minhash, mixing, toxicity
from activity_ledger.llm.jobs import TOXIC_FROM
from activity_ledger.llm.tables import keep, load

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.train(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
    packed = docs.select(F.struct("*").alias("doc"), toxicity.score_texts(F.col("text"), model).alias("found"))
    return packed.where(F.col("found.score") < TOXIC_FROM).select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    return exact_dedup.distinct_texts(exact_dedup.sort_texts(docs, F.col("text")))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    return minhash.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, load(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Read the sources by weight; ``reading`` numbers a document's repetitions from 1.

    An incoming column of that name is replaced.
    """
    taken = mixing.mix_sources(docs.drop("reading")).where("copies > 0")
    readings = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("reading")
    return taken.select("doc", readings).select("doc.*", "reading")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near-duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents, keeping each stage's result as Parquet for the next."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
