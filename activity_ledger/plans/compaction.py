"""Storing the history in one file per bucket of emails.

Daily snapshots and small appends leave a history in many files, and every
merge shuffles all of it.  A compacted history is stored by the hash of its
emails, and the catalog knows that, so the next merge reads each bucket where
the day's activity for the same emails arrives, and only the day is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_ledger.schemas import EMAIL, HISTORY_COLUMNS, USER_PAGEVIEWS
from activity_ledger.sources.catalog import create_external_table, write_bucketed_files

BUCKET = "bucket"


def bucket_of_file() -> Column:
    """Number of the bucket that a row of a bucketed table is stored in, from its file's name."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d+)(\..*)?$", 1).cast("int")


def compact_history(history: DataFrame, table: str, location: str, buckets: int = 16) -> None:
    """Store a history as the new catalog table ``table``, in at most one file per bucket.

    ``location`` must be a new folder, so the history being read is never
    overwritten.  The same email is always in the same bucket, and NULL emails
    share one.  Use at least ``spark.sql.shuffle.partitions`` buckets, or Spark
    shuffles the history after all.  A bucket is written and read by one task;
    choose the number so that one bucket suits it.
    """
    if buckets < 1:
        raise ValueError("a table needs at least one bucket")
    # Rows are dealt by the same hash that picks the bucket, so each task holds one whole bucket.
    dealt = history.select(*HISTORY_COLUMNS).repartition(buckets, EMAIL)
    write_bucketed_files(dealt, location, EMAIL, buckets, f"{table}_write")
    create_external_table(history.sparkSession, table, USER_PAGEVIEWS, location, bucket_column=EMAIL, buckets=buckets)


def read_with_buckets(spark: SparkSession, table: str) -> DataFrame:
    """A compacted history by name, with the number of each row's bucket."""
    return spark.table(table).select(*HISTORY_COLUMNS, bucket_of_file().alias(BUCKET))
