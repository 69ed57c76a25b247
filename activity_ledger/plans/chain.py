"""Chained daily merges with durable, resumable progress.

Each day's merge reads the previous day's snapshot and writes a new one under
``<root>/snapshot_date=<day>/attempt=<id>/``, so a run never overwrites a
location it reads and every snapshot is kept, queryable by date.  Reading the
snapshot just written also cuts the lineage, so a lost executor never
recomputes earlier days.

A day counts as done only once it is recorded in the progress log at
``<root>/_progress``, which is appended after the snapshot's write has
committed.  A restart resumes after the newest recorded day; a snapshot that
was being written, or that completed but was not recorded, belongs to an
unrecorded attempt and is ignored, and the day is merged again from the
recorded state, so no batch is counted twice or skipped.

With ``keep`` set, a run deletes the snapshots it has written itself once they
are no longer wanted, so storage does not grow with every day.  They are noted
in ``<root>/_expired`` first, so readers of the series never look for them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_ledger.functions.dates import parse_process_date
from activity_ledger.operators.merge import batch_for_date, incremental_merge
from activity_ledger.schemas import EMAIL, HISTORY_COLUMNS, USER_PAGEVIEWS
from activity_ledger.sources.catalog import point_table_at, split_table_name, write_bucketed_files
from activity_ledger.workspace import delete_folder

PROGRESS = "_progress"
EXPIRED = "_expired"
SNAPSHOT_DATE = "snapshot_date"


def _days(start: _dt.date, end: _dt.date) -> list[_dt.date]:
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _read_log(spark: SparkSession, root: str, log: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{root}/{log}")
    except AnalysisException:
        return spark.createDataFrame([], "day date, path string")


def completed_days(spark: SparkSession, root: str) -> DataFrame:
    """The progress log: one row per recorded day, (day, path)."""
    return _read_log(spark, root, PROGRESS)


def expired_days(spark: SparkSession, root: str) -> DataFrame:
    """The recorded days whose snapshots were deleted since, (day, path)."""
    return _read_log(spark, root, EXPIRED)


def _newest_recorded(spark: SparkSession, root: str, start: _dt.date, end: _dt.date) -> tuple[_dt.date, str] | None:
    # The log holds one small row per recorded day.
    row = (
        completed_days(spark, root)
        .where((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end)))
        .agg(F.max("day").alias("day"), F.max_by("path", "day").alias("path"))
        .first()
    )
    return (row["day"], row["path"]) if row is not None and row["day"] is not None else None


def _record(spark: SparkSession, root: str, day: _dt.date, path: str, log: str = PROGRESS) -> None:
    spark.createDataFrame([(day, path)], "day date, path string").write.mode("append").parquet(f"{root}/{log}")


def run_chain(
    spark: SparkSession,
    history: DataFrame,
    page_views: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    root: str,
    history_table: str | None = None,
    max_days: int | None = None,
    buckets: int | None = None,
    keep: int | None = None,
    keep_dates: Collection[str | _dt.date] = (),
) -> str | None:
    """Merge every daily batch from ``start`` to ``end`` in date order.

    Each run's output becomes the next run's history.  With
    ``history_table`` set, that external table is pointed at each new
    snapshot.  ``max_days`` bounds how many days this call merges; calling
    again with the same arguments continues where it stopped.  Returns the
    path of the newest recorded snapshot, or None if no day is recorded.

    With ``buckets`` (which needs ``history_table``), snapshots are written
    hash-bucketed by email and read back through the table, so from the
    second day on the merge joins history without shuffling it: only the
    day's batch is exchanged.  Use at least ``spark.sql.shuffle.partitions``
    buckets; with fewer, Spark prefers to shuffle history to the larger count.
    Each bucket is then read by one task, which adaptive execution cannot
    split, so bucketing suits histories without a heavily repeated key.

    With ``keep``, of the snapshots that this call writes only the newest
    ``keep`` (at least 1) and those dated in ``keep_dates`` stay; the others
    are deleted as soon as a newer one is recorded and the history table reads
    it.  Snapshots of earlier calls always stay.  What a failed write leaves
    behind is deleted before the error is passed on.
    """
    if buckets and not history_table:
        raise ValueError("bucketed snapshots are read through a history table")
    s, e = parse_process_date(start), parse_process_date(end)
    wanted = {parse_process_date(day) for day in keep_dates}
    ours: list[tuple[_dt.date, str]] = []  # this call's snapshots that may expire

    def open_snapshot(path: str) -> DataFrame:
        if history_table:
            point_table_at(spark, history_table, USER_PAGEVIEWS, path, EMAIL, buckets)
        if buckets:
            return spark.table(history_table).select(*HISTORY_COLUMNS)
        return spark.read.schema(USER_PAGEVIEWS).parquet(path)

    def write_snapshot(df: DataFrame, path: str) -> None:
        if buckets:
            db, table = split_table_name(history_table)
            scratch = f"{table}_write_{uuid.uuid4().hex}"
            write_bucketed_files(df, path, EMAIL, buckets, scratch if db is None else f"{db}.{scratch}")
        else:
            df.write.mode("errorifexists").parquet(path)

    newest = _newest_recorded(spark, root, s, e)
    if newest is None:
        current, first, latest = history.select(*HISTORY_COLUMNS), s, None
    else:
        current, first, latest = open_snapshot(newest[1]), newest[0] + _dt.timedelta(days=1), newest[1]
    for n, day in enumerate(_days(first, e) if first <= e else []):
        if max_days is not None and n >= max_days:
            break
        out = f"{root}/{SNAPSHOT_DATE}={day.isoformat()}/attempt={uuid.uuid4().hex}"
        try:
            write_snapshot(incremental_merge(current, batch_for_date(page_views, day), day), out)
        except BaseException:
            delete_folder(spark, out)
            raise
        _record(spark, root, day, out)
        current, latest = open_snapshot(out), out
        ours.append((day, out))
        while keep is not None and len(ours) > max(1, keep):
            old, path = ours.pop(0)
            if old not in wanted:
                _record(spark, root, old, path, EXPIRED)
                delete_folder(spark, path)
    return latest


def snapshot_series(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded snapshot of a chain that is still stored, with its ``snapshot_date``.

    Only recorded attempts are read, so partial or superseded snapshots
    never appear.
    """
    log = completed_days(spark, root).join(expired_days(spark, root), "path", "left_anti").orderBy("day").collect()
    if not log:
        return spark.createDataFrame([], f"{SNAPSHOT_DATE} date, email string, page_view bigint, "
                                         "created_date date, last_active date")
    # The log lists one path per day of the chain.
    snapshots = spark.read.option("basePath", root).parquet(*[r["path"] for r in log])
    return snapshots.select(F.col(SNAPSHOT_DATE).cast("date").alias(SNAPSHOT_DATE), *HISTORY_COLUMNS)


def snapshot_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per recorded snapshot of a chain, whether it was kept, and the rows read back from it (NULL once deleted)."""
    expired = expired_days(spark, root).select("path", F.lit(True).alias("_expired"))
    read_back = snapshot_series(spark, root).groupBy(SNAPSHOT_DATE).agg(F.count(F.lit(1)).alias("n_rows"))
    kept = F.col("_expired").isNull()
    return (
        completed_days(spark, root)
        .withColumnRenamed("day", SNAPSHOT_DATE)
        .join(expired, "path", "left")
        .join(read_back, SNAPSHOT_DATE, "left")
        .select(SNAPSHOT_DATE, kept.alias("kept"), F.when(kept, F.coalesce("n_rows", F.lit(0))).alias("n_rows"))
    )
