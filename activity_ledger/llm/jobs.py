"""Corpus jobs over a folder of Parquet tables.

Each function takes a SparkSession and a folder holding ``<table>.parquet``
for documents, pages, benchmark and labels, runs one operator over the whole
tables, and returns a digest of its result: ids, counts and hashes that are
easy to compare between runs and to join to the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_ledger.llm import (
    decontamination,
    exact_dedup,
    licenses,
    minhash,
    mixing,
    quality,
    secrets,
    suffix_dedup,
    toxicity,
    warc,
)
from activity_ledger.llm.tables import load
from activity_ledger.workspace import new_work_dir

TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix takes that reads sources by weight and none more than three times."""
    mixed = mixing.mix_sources(load(spark, tables_dir, "documents"), weights=(5.0, 2.0, 1.0), max_epochs=3.0)
    taken = (F.col("size") * F.col("copies")).cast("long")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    path = new_work_dir(spark, "warc")
    warc.write_archives(load(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of each document."""
    found = minhash.near_duplicates(load(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that a document with a smaller id has, too."""
    return suffix_dedup.remove_repeats(load(spark, tables_dir, "documents")).drop("kept")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document, by kind and place."""
    found = secrets.scan_secrets(load(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.STRONG],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    found = decontamination.find_leaks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.groupBy(F.col("doc").alias("doc_id"), F.col("item").alias("item_id")).agg(
        F.max("coverage").alias("coverage")
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in each document, by label and place."""
    found = licenses.scan_licenses(load(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["start"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["start"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of each document; the one with the largest id stays."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    in_order = exact_dedup.sort_texts(docs, F.col("text"), keep_largest=True, carry=["doc_id"])
    return exact_dedup.copy_groups(in_order).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document from a model that has not seen the held-out quarter's labels."""
    docs = load(spark, tables_dir, "documents")
    model = toxicity.train(docs, load(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity.score_texts(F.col("text"), model).alias("found"))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("found.spans").alias("toxic_spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document from a model that has not seen the held-out third's labels."""
    measured = quality.measure_texts(load(spark, tables_dir, "documents"))
    trusted = load(spark, tables_dir, "labels").where("quality = 1").where(~quality.held_out(F.col("doc_id")))
    scored = quality.score_measured(measured, quality.train(measured, trusted.select("doc_id").distinct()))
    return scored.select(
        F.col("key").alias("doc_id"),
        quality.held_out(F.col("key")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
