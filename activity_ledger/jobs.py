"""Jobs over a folder of the ledger's Parquet tables.

Each function takes a SparkSession and a folder holding ``<table>.parquet``
for page_views, page_view_lines, user_pageviews, user_pageviews_mirror,
job_runs, ingest_manifest and schema_fields, runs one job over the whole
tables, and returns its result as a DataFrame.  Jobs that write snapshots or
logs put them in a fresh folder under the session's ``spark.checkpoint.dir``.

Defaults for dates describe the span of a month of batches: history as of
2024-02-29, daily batches 2024-03-01..2024-03-30.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_ledger.functions.dates import strict_date
from activity_ledger.operators import compare, merge, profile, quarantine, sketches
from activity_ledger.plans import chain, compaction, daily_job, erasure, ingest, runs
from activity_ledger.schemas import (
    BATCH_DATE,
    EMAIL,
    HISTORY_COLUMNS,
    PAGE_VIEW,
    PAGES,
    declared_fields,
)
from activity_ledger.sources import catalog, lookup
from activity_ledger.streaming import jobs as streams
from activity_ledger.workspace import new_work_dir

PROCESS_DATE = "2024-03-15"
SPAN_START = "2024-03-01"
SPAN_END = "2024-03-30"
SNAPSHOT_AS_OF = "2024-02-29"
HISTORY_LOCATION = "warehouse/user_pageviews/current"
WORK_DATABASE = "activity_ledger_work"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "page_views")


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "user_pageviews")


def _mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "user_pageviews_mirror")


def _batch(spark: SparkSession, tables_dir: str, day: str = PROCESS_DATE) -> DataFrame:
    return merge.batch_for_date(_views(spark, tables_dir), day)


def _pairs(spark: SparkSession, tables_dir: str, day: str = PROCESS_DATE) -> DataFrame:
    counts = merge.count_by_key(_batch(spark, tables_dir, day))
    return merge.join_counts_to_history(counts, _history(spark, tables_dir))


# --- the merge and its stages ---------------------------------------------


def incremental_merge(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """One day's batch merged into the history."""
    return merge.incremental_merge(_history(spark, tables_dir), _batch(spark, tables_dir, process_date), process_date)


def count_by_key(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """The day's rows per email."""
    return merge.count_by_key(_batch(spark, tables_dir, process_date))


def project_alias(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """The day's batch delta: email, page_view and the process date as text."""
    return merge.batch_delta(count_by_key(spark, tables_dir, process_date), process_date)


def stamp_process_date(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """Every row of the day's batch dated by the process date."""
    return merge.stamp_process_date(_batch(spark, tables_dir, process_date), process_date)


def stamp_current_date(spark: SparkSession, tables_dir: str, batch_date: str = PROCESS_DATE) -> DataFrame:
    """The day's per-email counts dated by the session's current date."""
    return merge.stamp_current_date(count_by_key(spark, tables_dir, batch_date))


def full_outer_join(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """The day's per-email counts joined to the history, unmatched rows of both kept."""
    return _pairs(spark, tables_dir, process_date)


def coalesce_key(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """The merged email of every joined row."""
    return _pairs(spark, tables_dir, process_date).select(merge.merged_email().alias(EMAIL))


def add_counters(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """Merged email and stored plus daily count."""
    return _pairs(spark, tables_dir, process_date).select(
        merge.merged_email().alias(EMAIL), merge.merged_page_view().alias(PAGE_VIEW)
    )


def first_seen_date(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """Merged email and first-active date."""
    return _pairs(spark, tables_dir, process_date).select(
        merge.merged_email().alias(EMAIL), merge.merged_created_date(process_date).alias("created_date")
    )


def last_active_date(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """Merged email and last-active date."""
    return _pairs(spark, tables_dir, process_date).select(
        merge.merged_email().alias(EMAIL), merge.merged_last_active(process_date).alias("last_active")
    )


def cast_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged run's process date text and its date, NULL unless a valid YYYY-MM-DD."""
    r = load(spark, tables_dir, "job_runs")
    return r.select("run_id", "process_date", strict_date("process_date").alias("as_date"))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history without its dates; an unknown column name is ignored."""
    return compare.drop_columns(_history(spark, tables_dir), ["created_date", "last_active", "no_such_column"])


def merge_change_set(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """Rows a day's merge inserted or updated."""
    return merge.merge_change_set(_history(spark, tables_dir), _batch(spark, tables_dir, process_date), process_date)


# --- many days at once ------------------------------------------------------


def full_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The end-of-span history from the starting history and all batches, in one pass."""
    return merge.recompute_history(_history(spark, tables_dir), _views(spark, tables_dir))


def catch_up_merge(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Several missed daily batches merged in one run."""
    return merge.catch_up_merge(_history(spark, tables_dir), _views(spark, tables_dir), start, end)


def history_buckets(spark: SparkSession) -> int:
    """A bucket count for chained snapshots: the session's shuffle partition count."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(setting) if setting.isdigit() else 200


def run_daily_chain(
    spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END, max_days: int | None = None,
    root: str | None = None, history_table: str | None = None, buckets: int | None = None,
    keep: int | None = None, keep_dates: tuple[str, ...] = (),
) -> tuple[str, str, str | None]:
    """Run the chain of daily merges over the folder's tables; returns (root, table, newest snapshot).

    Each snapshot is written to a new location and an external history table
    is pointed at it.  Passing the same ``root`` and ``history_table`` again
    resumes.  ``buckets`` (see :func:`history_buckets`) writes snapshots
    bucketed by email so later days shuffle only their batch; it is off by
    default because a bucket is read by a single task, so a key stored on a
    large share of history rows could not be split, whereas the shuffled
    join lets adaptive execution split it.
    """
    root = root or new_work_dir(spark, "chain")
    table = history_table or f"{WORK_DATABASE}.history_{uuid.uuid4().hex}"
    latest = chain.run_chain(
        spark, _history(spark, tables_dir), _views(spark, tables_dir), start, end, root,
        history_table=table, max_days=max_days, buckets=buckets, keep=keep, keep_dates=keep_dates,
    )
    return root, table, latest


def _run_unnamed_chain(
    spark: SparkSession, tables_dir: str, start: str, end: str, keep: int | None = None, keep_dates: tuple[str, ...] = ()
) -> tuple[str, str | None]:
    """Run the chain with a history table of its own and take that table out of the catalog again.

    The snapshots stay.  Returns (root, newest snapshot).
    """
    existed = catalog.database_exists(spark, WORK_DATABASE)
    table = f"{WORK_DATABASE}.history_{uuid.uuid4().hex}"
    try:
        root, _, latest = run_daily_chain(
            spark, tables_dir, start, end, history_table=table, keep=keep, keep_dates=keep_dates
        )
    finally:
        catalog.drop_table(spark, table)
        if not existed:
            catalog.drop_database(spark, WORK_DATABASE)
    return root, latest


def chained_daily_merge(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """The history after one daily merge per day of the span, each reading the previous snapshot."""
    _, latest = _run_unnamed_chain(spark, tables_dir, start, end)
    return spark.read.parquet(latest).select(*HISTORY_COLUMNS) if latest else _history(spark, tables_dir)


def snapshot_series(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Every daily snapshot of the chain, each tagged with its date."""
    root, _ = _run_unnamed_chain(spark, tables_dir, start, end)
    return chain.snapshot_series(spark, root)


def snapshot_expiry(
    spark: SparkSession, tables_dir: str, keep: int = 7, keep_dates: tuple[str, ...] = ("2024-03-10",)
) -> DataFrame:
    """Daily snapshots of a chain that deletes all but the newest ``keep`` and those that readers still use."""
    root, _ = _run_unnamed_chain(spark, tables_dir, SPAN_START, SPAN_END, keep, keep_dates)
    return chain.snapshot_retention(spark, root)


def merge_vs_recompute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows on which the chained daily merges and the one-pass recomputation disagree."""
    return compare.table_diff(chained_daily_merge(spark, tables_dir), full_recompute(spark, tables_dir))


def end_of_span_history(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """The chain's final history, computed in one pass over the span's batches."""
    return merge.catch_up_merge(_history(spark, tables_dir), _views(spark, tables_dir), start, end)


def merge_branch_counts(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per day of the chain: batch rows and matched, idle and new rows."""
    return profile.merge_branch_counts(_history(spark, tables_dir), _views(spark, tables_dir), start, end)


def dormant_users(spark: SparkSession, tables_dir: str, reference_date: str = SPAN_END, days: int = 30) -> DataFrame:
    """End-of-span history rows idle for more than ``days`` days."""
    return profile.dormant_users(end_of_span_history(spark, tables_dir), reference_date, days)


def top_users_by_views(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k end-of-span history rows with the most views."""
    return profile.top_users_by_views(end_of_span_history(spark, tables_dir), k)


def user_activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per email and batch date: views and the running total from the stored count."""
    return profile.user_activity_timeline(_views(spark, tables_dir), _history(spark, tables_dir))


def replay_job_runs(spark: SparkSession, tables_dir: str, history_location: str = HISTORY_LOCATION) -> DataFrame:
    """The logged successful runs re-executed in order; one row per rebuilt snapshot."""
    root = new_work_dir(spark, "replay")
    return runs.replay_runs(
        spark,
        load(spark, tables_dir, "job_runs"),
        _views(spark, tables_dir),
        _history(spark, tables_dir),
        root,
        history_location,
    )


def run_parameter_resolution(spark: SparkSession, tables_dir: str, history_location: str = HISTORY_LOCATION) -> DataFrame:
    """Each logged run's effective parameters and whether it may run."""
    return runs.resolve_run_parameters(load(spark, tables_dir, "job_runs"), history_location)


# --- reports ----------------------------------------------------------------


def daily_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and active users per batch."""
    return profile.daily_view_counts(_views(spark, tables_dir))


def page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and users per page per batch."""
    return profile.page_view_counts(_views(spark, tables_dir))


def top_emails_by_share(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The emails holding the largest shares of all views."""
    return profile.top_emails_by_share(_views(spark, tables_dir), k)


def batch_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: volume, missing values, repeats, late and early rows."""
    return profile.batch_quality_profile(_views(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per batch by days between the view and its batch."""
    return profile.late_arrivals(_views(spark, tables_dir))


def history_quality_report(spark: SparkSession, tables_dir: str, snapshot_date: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The history's defects that change merge results, as one row of counts."""
    return profile.history_quality_report(_history(spark, tables_dir), snapshot_date)


def history_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History emails stored on more than one row."""
    return profile.history_duplicate_keys(_history(spark, tables_dir))


def duplicate_key_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history cleaned of repeated emails."""
    return profile.resolve_duplicate_keys(_history(spark, tables_dir))


def user_churn_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each first-active month not seen since each batch date, after the span's merges."""
    return profile.churn_by_cohort(end_of_span_history(spark, tables_dir), SPAN_START, SPAN_END)


def user_visits(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Visits of each user: start, end, views and distinct pages."""
    return profile.user_visits(_views(spark, tables_dir), pause_minutes)


def page_transitions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Which page users go to next, with the number of times and of users."""
    return profile.page_transitions(_views(spark, tables_dir), pause_minutes)


def entry_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that bring in new users, and how many of those users return on a later day."""
    return profile.entry_pages(_views(spark, tables_dir), _history(spark, tables_dir))


def stored_user_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active users of the 1, 7 and 30 days up to each day, from one stored summary per day."""
    path = f"{new_work_dir(spark, 'user-sketches')}/days"
    sketches.store_day_sketches(_views(spark, tables_dir), path)
    return sketches.active_users_by_span(spark, path)


def user_lookup(spark: SparkSession, tables_dir: str, after: str = SPAN_END) -> DataFrame:
    """All views of the users whose last active date lies after ``after``, from a copy stored for such lookups."""
    path = f"{new_work_dir(spark, 'user-lookup')}/views"
    lookup.store_for_lookup(_views(spark, tables_dir), path)
    users = _history(spark, tables_dir).where(F.col("last_active") > F.lit(after).cast("date"))
    return lookup.views_of(spark.read.parquet(path), users)


def user_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the users whose history lacks a first active date from every table that names them; rows erased per user."""
    history = _history(spark, tables_dir)
    requests = erasure.requested_users(history.where(F.col("created_date").isNull()))
    tables = {
        "views": erasure.Holding(_views(spark, tables_dir), EMAIL),
        "lines": erasure.Holding(load(spark, tables_dir, "page_view_lines"), "line", delimited=True),
        "history_rows": erasure.Holding(history, EMAIL),
        "mirror_rows": erasure.Holding(_mirror(spark, tables_dir), EMAIL),
    }
    return erasure.erase_users(tables, requests, new_work_dir(spark, "erasure"))


def email_variant_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users split across emails that differ only by case or surrounding white space."""
    return profile.email_variant_collisions(_views(spark, tables_dir), _history(spark, tables_dir))


# --- comparison ---------------------------------------------------------------


def sort_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history numbered in canonical order."""
    return compare.with_canonical_position(_history(spark, tables_dir))


def table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows not common to the history and its replica, as multisets."""
    return compare.table_diff(_history(spark, tables_dir), _mirror(spark, tables_dir))


def tables_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the history and its replica hold the same rows, with difference counts."""
    return compare.diff_summary(_history(spark, tables_dir), _mirror(spark, tables_dir))


def table_diff_excluding(
    spark: SparkSession, tables_dir: str, exclude: str | tuple[str, ...] | None = ("last_active",)
) -> DataFrame:
    """The multiset difference ignoring chosen columns: a name, several, or None for none."""
    return compare.table_diff(_history(spark, tables_dir), _mirror(spark, tables_dir), exclude=exclude)


def keyed_table_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per email reconciliation of the history and its replica."""
    return compare.keyed_table_diff(_history(spark, tables_dir), _mirror(spark, tables_dir), key=EMAIL)


def declared_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both history tables checked against the declared history schema."""
    declared = declared_fields(load(spark, tables_dir, "schema_fields"), "user_pageviews")
    return compare.schema_conformance(declared, "user_pageviews", _history(spark, tables_dir)).unionByName(
        compare.schema_conformance(declared, "user_pageviews_mirror", _mirror(spark, tables_dir))
    )


# --- delivered files ------------------------------------------------------------


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the delivered lines into a parsed batch and a quarantine table.

    Both are written to the run's folder; the result is their rows together,
    with each line's status.
    """
    parsed = quarantine.parse_lines(load(spark, tables_dir, "page_view_lines"))
    return quarantine.write_parsed(parsed, new_work_dir(spark, "csv-quarantine")).drop("line")


def csv_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files whose header does not match the declared batch columns."""
    fields = declared_fields(load(spark, tables_dir, "schema_fields"), "page_views")
    expected = fields.agg(F.sort_array(F.collect_list(F.struct("position", "field_name"))).alias("_f")).select(
        F.transform("_f", lambda x: x["field_name"])
    )
    return quarantine.header_check(load(spark, tables_dir, "page_view_lines"), expected.scalar())


def validated_etl_run(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """The daily job run from the raw delivered lines, bad lines quarantined."""
    root = new_work_dir(spark, "validated")
    out = daily_job.run_validated_merge(
        load(spark, tables_dir, "page_view_lines"),
        _history(spark, tables_dir),
        process_date,
        f"{root}/snapshot",
        f"{root}/quarantine",
    )
    return spark.read.parquet(out)


def redelivered_batch_correction(spark: SparkSession, tables_dir: str, process_date: str = PROCESS_DATE) -> DataFrame:
    """The end-of-span history after one day's files were delivered again and replace its old batch."""
    lines = load(spark, tables_dir, "page_view_lines").where(F.col("file_path").contains(process_date))
    delivered = quarantine.accepted_rows(quarantine.parse_lines(lines))
    feed = merge.replace_batch(_views(spark, tables_dir), delivered, process_date)
    return merge.catch_up_merge(_history(spark, tables_dir), feed, SPAN_START, SPAN_END)


def manifest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load manifest's target names, schema status and reader options."""
    return ingest.validate_manifest(load(spark, tables_dir, "ingest_manifest"), load(spark, tables_dir, "schema_fields"))


# --- catalog --------------------------------------------------------------------


def history_table_compaction(spark: SparkSession, tables_dir: str, buckets: int = 16) -> DataFrame:
    """The end-of-span history stored as a table with one file per bucket of emails, and each row's bucket.

    The result is checkpointed, and the catalog is left as it was.
    """
    existed = catalog.database_exists(spark, WORK_DATABASE)
    table = f"{WORK_DATABASE}.history_{uuid.uuid4().hex}"
    history = merge.catch_up_merge(_history(spark, tables_dir), _views(spark, tables_dir), SPAN_START, SPAN_END)
    try:
        compaction.compact_history(history, table, new_work_dir(spark, "compacted"), buckets)
        return compaction.read_with_buckets(spark, table).checkpoint(eager=True)
    finally:
        catalog.drop_table(spark, table)
        if not existed:
            catalog.drop_database(spark, WORK_DATABASE)


def create_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest's databases ensured twice; each attempt's before and after state.

    Databases this call created are dropped again at the end when still
    empty, so the session's catalog is left as it was found.
    """
    m = load(spark, tables_dir, "ingest_manifest")
    names = (
        m.select(F.when(F.instr("dataset", ".") > 0, F.lower(F.substring_index("dataset", ".", 1))).alias("db"))
        .where(F.col("db").isNotNull())
        .distinct()
        .orderBy("db")
        .collect()
    )
    rows, created = [], []
    for r in names:
        for attempt in (1, 2):
            before, after = catalog.ensure_database(spark, r["db"])
            rows.append((r["db"], attempt, before, after))
            if attempt == 1 and not before:
                created.append(r["db"])
    for db in created:
        catalog.drop_database(spark, db)
    return spark.createDataFrame(
        rows, "database string, attempt int, existed_before boolean, exists_after boolean"
    )


def hive_format_overwrite(spark: SparkSession, tables_dir: str, name: str = "activity_db.pageviews_hive") -> DataFrame:
    """The replica saved as a Hive-format table and read back; needs Hive support.

    The rows read back are checkpointed, then the table is dropped again, and
    its database too when this call created it and it is empty.
    """
    db, _ = catalog.split_table_name(name)
    created = db is not None and not catalog.database_exists(spark, db)
    catalog.save_hive_table(_mirror(spark, tables_dir), name)
    rows = spark.table(name).checkpoint(eager=True)
    catalog.drop_table(spark, name)
    if created:
        catalog.drop_database(spark, db)
    return rows


# --- streams ---------------------------------------------------------------------


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = load(spark, tables_dir, name).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(tables_dir)
    )


def streaming_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running views per email over the batch feed read as a stream."""
    root = new_work_dir(spark, "stream-counts")
    streams.start_view_counts(_stream(spark, tables_dir, "page_views"), f"{root}/log", f"{root}/checkpoint").awaitTermination()
    return streams.view_counts(spark, f"{root}/log")


def streaming_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history kept current by merging the batch feed as it streams in."""
    root = new_work_dir(spark, "stream-merge")
    streams.start_history_merge(
        _stream(spark, tables_dir, "page_views"),
        _history(spark, tables_dir),
        f"{root}/log",
        f"{root}/published",
        f"{root}/checkpoint",
    ).awaitTermination()
    return streams.published_history(spark, f"{root}/published", _history(spark, tables_dir))


def streaming_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines parsed as they land: accepted rows and quarantined lines."""
    root = new_work_dir(spark, "stream-lines")
    streams.start_lines_quarantine(
        _stream(spark, tables_dir, "page_view_lines"), f"{root}/accepted", f"{root}/quarantine", f"{root}/checkpoint"
    ).awaitTermination()
    return streams.quarantine_outputs(spark, f"{root}/accepted", f"{root}/quarantine").drop("line")


# --- sketches --------------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct emails per batch."""
    return sketches.approx_distinct_by(_views(spark, tables_dir), EMAIL, [BATCH_DATE], rsd=0.01).withColumnRenamed(
        "est", "est_users"
    )


def approx_distinct_users_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct emails over the whole span."""
    return sketches.approx_distinct_by(_views(spark, tables_dir), EMAIL, [], rsd=0.005).withColumnRenamed(
        "est", "est_users"
    )


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated quantiles of accumulated views per end-of-span history row."""
    return sketches.approx_quantiles(end_of_span_history(spark, tables_dir), PAGE_VIEW, [0.5, 0.9, 0.99, 0.999])


def approx_heavy_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails each holding at least 1% of the batch feed, found with bounded memory."""
    hits = sketches.heavy_hitters(_views(spark, tables_dir), EMAIL, (), min_share=0.01, max_error=0.0005)
    return hits.select(EMAIL, "est_views")


def approx_batch_views_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the pages with at least 2% of the day's views, found with bounded memory."""
    return sketches.heavy_hitters(_views(spark, tables_dir), PAGES, (BATCH_DATE,), min_share=0.02, max_error=0.001)
