"""Building up the history from a landing folder of delivered CSV files.

The folder is all that the job is given: files are found in it at any depth,
and the date in a file's path tells its daily batch.  Every file's header is
checked and every line judged as in :mod:`activity_ledger.operators.quarantine`.
All days are merged in one pass, which gives the same history as merging them
one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_ledger.functions.dates import strict_date
from activity_ledger.operators.merge import recompute_history
from activity_ledger.operators.quarantine import BATCH_FIELDS, OK, parse_lines, rejected_lines, write_parsed
from activity_ledger.plans.daily_job import check_output_location
from activity_ledger.schemas import BATCH_DATE
from activity_ledger.sources.catalog import table_location
from activity_ledger.sources.files import read_lines, write_snapshot
from activity_ledger.workspace import new_work_dir

NO_BATCH_DATE = "no_batch_date"


def batch_date_of(file_path: Column) -> Column:
    """The last YYYY-MM-DD in a file's path as a date; NULL without a valid one."""
    return strict_date(F.regexp_extract(file_path, r".*(?<!\d)(\d{4}-\d{2}-\d{2})(?!\d)", 1))


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """All data lines in a landing folder, parsed, with the ``batch_date`` of their file.

    Lines of a file whose path has no date are rejected as 'no_batch_date'.
    """
    day = batch_date_of(F.col("file_path"))
    parsed = parse_lines(read_lines(spark, landing_path)).withColumn(BATCH_DATE, day)
    dated = F.col(BATCH_DATE).isNotNull()
    emptied = {c: F.when(dated, F.col(c)) for c in BATCH_FIELDS}
    return parsed.withColumns({**emptied, "status": F.when(dated, F.col("status")).otherwise(F.lit(NO_BATCH_DATE))})


def run_backfill(spark: SparkSession, landing_path: str, history_table: str, output_path: str, quarantine_path: str) -> str:
    """Merge every delivered file under ``landing_path`` into ``history_table``'s rows.

    The new history replaces the snapshot at ``output_path``, and rejected
    lines with their file, number and reason the table at ``quarantine_path``.
    Neither may overlap the landing folder, the history or the other.  A
    folder without data lines gives the history as it is.
    """
    inputs = [landing_path, table_location(spark, history_table)]
    check_output_location(output_path, [*inputs, quarantine_path])
    check_output_location(quarantine_path, inputs)
    parsed = write_parsed(read_landing(spark, landing_path), new_work_dir(spark, "backfill"))
    rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    accepted = parsed.where(F.col("status") == OK).select(*BATCH_FIELDS, BATCH_DATE)
    return write_snapshot(recompute_history(spark.table(history_table), accepted), output_path)
