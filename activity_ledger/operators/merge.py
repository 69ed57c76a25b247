"""The incremental activity merge.

A daily batch of page views is counted per email and merged into the
per-user history: returning users get their count added and their last
active date set to the process date, new users are inserted, and idle users
are carried forward.  The same merge applies to activity gathered over many
days at once, which is how a chain of daily runs is recomputed in one pass.

Semantics kept on purpose:

* Emails match as exact strings; NULL matches nothing.  All NULL-email rows
  of one batch form one group, which always becomes a new row.
* Every history row survives; a history email stored k times gives k rows,
  each credited with the full batch count.
* A NULL stored count counts as 0.  ``created_date`` keeps a stored value even
  when it is later than the process date, and ``last_active`` is replaced by
  the process date even when that moves it backwards.

Plan shape.  The batch side is aggregated first (partial, map-side), so a hot
email costs one row per task before the shuffle.  One full outer join then
merges the activity into the history, which is shuffled once, or not at all if
it is stored bucketed by email.  History rows with a NULL email can never match
and stay out of the join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_ledger.functions.dates import date_column
from activity_ledger.schemas import (
    BATCH_DATE,
    CREATED_DATE,
    EMAIL,
    HISTORY_COLUMNS,
    LAST_ACTIVE,
    PAGE_VIEW,
    PAGES,
)

# Columns of an activity frame: one row per non-NULL email, or per batch date
# for the NULL-email rows of that date.
ACT_N = "n"
ACT_FIRST = "first_active"
ACT_LAST = "last_active_day"
# Optional flag telling keyed rows from NULL-email rows.  A branch that sets
# it to a literal lets the optimizer drop that branch from the other side's
# plan instead of scanning it under a contradictory filter.
ACT_KEYED = "_keyed"

# Branch of the merge a row came from.
MATCHED = "matched"
IDLE = "idle"
NEW = "new"

DateLike = str | _dt.date | Column


def batch_for_date(page_views: DataFrame, batch_date: DateLike) -> DataFrame:
    """Rows of the batch feed that arrived in the batch of ``batch_date``.

    The predicate is on a plain column, so it reaches the Parquet scan.
    """
    return page_views.where(F.col(BATCH_DATE) == date_column(batch_date))


def count_by_key(batch: DataFrame, key: str = EMAIL) -> DataFrame:
    """Rows per key as ``(key, page_view)``; NULL keys form one group.

    Every row counts, repeated rows and rows without a page included.
    """
    return batch.groupBy(key).agg(F.count(F.lit(1)).alias(PAGE_VIEW))


def batch_delta(counts: DataFrame, process_date_text: str) -> DataFrame:
    """Shape per-email counts as the batch delta ``(email, page_view, last_active)``.

    ``last_active`` carries the process date exactly as configured, still as
    text; it becomes a date when merged.
    """
    return counts.select(
        F.col(EMAIL), F.col(PAGE_VIEW), F.lit(process_date_text).alias(LAST_ACTIVE)
    )


def stamp_process_date(batch: DataFrame, process_date: DateLike, name: str = "process_date") -> DataFrame:
    """Date every batch row with the run's process date, whatever its view time."""
    return batch.select(F.col(EMAIL), F.col(PAGES), date_column(process_date).alias(name))


def stamp_current_date(counts: DataFrame) -> DataFrame:
    """Date per-email counts by the session's current date instead of a configured one."""
    return counts.select(F.col(EMAIL), F.col(PAGE_VIEW), F.current_date().alias(LAST_ACTIVE))


def daily_activity(batch: DataFrame, process_date: DateLike) -> DataFrame:
    """Activity of one batch, every row dated by the process date."""
    d = date_column(process_date)
    return count_by_key(batch).select(
        F.col(EMAIL),
        F.col(PAGE_VIEW).alias(ACT_N),
        d.alias(ACT_FIRST),
        d.alias(ACT_LAST),
    )


def span_activity(page_views: DataFrame) -> DataFrame:
    """Activity of many daily batches, each row dated by its own batch date.

    Per non-NULL email: the row count and the first and last batch dates.
    NULL-email rows give one row per batch date, because each daily run turns
    its NULL group into a separate new history row.
    """
    keyed = (
        page_views.where(F.col(EMAIL).isNotNull())
        .groupBy(EMAIL)
        .agg(
            F.count(F.lit(1)).alias(ACT_N),
            F.min(BATCH_DATE).alias(ACT_FIRST),
            F.max(BATCH_DATE).alias(ACT_LAST),
        )
        .withColumn(ACT_KEYED, F.lit(True))
    )
    nulls = (
        page_views.where(F.col(EMAIL).isNull())
        .groupBy(BATCH_DATE)
        .agg(F.count(F.lit(1)).alias(ACT_N))
        .select(
            F.lit(None).cast("string").alias(EMAIL),
            F.col(ACT_N),
            F.col(BATCH_DATE).alias(ACT_FIRST),
            F.col(BATCH_DATE).alias(ACT_LAST),
            F.lit(False).alias(ACT_KEYED),
        )
    )
    return keyed.unionByName(nulls)


def merge_activity(
    history: DataFrame, activity: DataFrame, branch: str | None = None, split_hot_keys: bool = False
) -> DataFrame:
    """Merge per-email activity into the history.

    ``activity`` has columns (email, n, first_active, last_active_day) with at
    most one row per non-NULL email; NULL-email rows never match.  Matched
    history rows get ``coalesce(page_view, 0) + n``, ``coalesce(created_date,
    first_active)`` and ``last_active_day``.  Unmatched history rows keep their
    values with a NULL count read as 0.  Unmatched activity rows become new
    rows ``(email, n, first_active, last_active_day)``.

    With ``branch`` set, a column of that name tells which branch each row
    came from: 'matched', 'idle' or 'new'.

    The merge is one full outer join, which shuffles the history once.  Such a
    join cannot divide the rows of one key.  For a history that stores a key on
    very many rows, ``split_hot_keys`` joins in two steps that can; it costs a
    second shuffle of the history's keys and gives the same rows.
    """
    hist = history.select(*HISTORY_COLUMNS)
    keyed_flag = F.col(ACT_KEYED) if ACT_KEYED in activity.columns else F.col(EMAIL).isNotNull()
    act = activity.select(EMAIL, ACT_N, ACT_FIRST, ACT_LAST, keyed_flag.alias(ACT_KEYED))
    hist_keyed = hist.where(F.col(EMAIL).isNotNull()).withColumn("_stored", F.lit(True))
    # History rows without an email never match, so they stay out of the join.
    hist_unkeyed = hist.where(F.col(EMAIL).isNull()).withColumn("_stored", F.lit(True))
    if split_hot_keys:
        act_keyed = act.where(F.col(ACT_KEYED)).drop(ACT_KEYED)
        added = _not_in(act_keyed, hist_keyed, EMAIL).unionByName(act.where(~F.col(ACT_KEYED)).drop(ACT_KEYED))
        joined = hist_keyed.join(act_keyed, on=EMAIL, how="left").unionByName(added, allowMissingColumns=True)
    else:
        joined = hist_keyed.join(act.drop(ACT_KEYED), on=EMAIL, how="full")
    rows = joined.unionByName(hist_unkeyed, allowMissingColumns=True)

    hit = F.col(ACT_N).isNotNull()
    merged = rows.select(
        F.col(EMAIL),
        (F.coalesce(F.col(PAGE_VIEW), F.lit(0)) + F.coalesce(F.col(ACT_N), F.lit(0))).alias(PAGE_VIEW),
        F.coalesce(F.col(CREATED_DATE), F.col(ACT_FIRST)).alias(CREATED_DATE),
        F.when(hit, F.col(ACT_LAST)).otherwise(F.col(LAST_ACTIVE)).alias(LAST_ACTIVE),
        F.when(F.col("_stored").isNull(), F.lit(NEW)).when(hit, F.lit(MATCHED)).otherwise(F.lit(IDLE)).alias("_branch"),
    )
    if branch is None:
        return merged.drop("_branch")
    return merged.withColumnRenamed("_branch", branch)


def _not_in(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose key occurs nowhere in ``other``.

    Written as a left join to the distinct keys of ``other`` rather than an
    anti join: an anti join would be pushed below the aggregate that built
    ``rows``, recomputing it, while this form shares that aggregate's
    shuffle with the merge's other join.  The keys are deduplicated first, so
    a key stored on very many rows of ``other`` is one row in the join.
    """
    known = other.select(F.col(key)).distinct().withColumn("_known", F.lit(True))
    return rows.join(known, on=key, how="left").where(F.col("_known").isNull()).drop("_known")


def incremental_merge(history: DataFrame, batch: DataFrame, process_date: DateLike) -> DataFrame:
    """Merge one day's batch into the history, dated by ``process_date``.

    ``process_date`` is validated YYYY-MM-DD text, a date, or a date Column
    such as ``current_date()``.
    """
    return merge_activity(history, daily_activity(batch, process_date))


def recompute_history(history: DataFrame, page_views: DataFrame) -> DataFrame:
    """The history after merging every batch in ``page_views`` day by day, in one pass.

    Equal to chaining :func:`incremental_merge` over the batch dates in order,
    because a chain only ever adds counts, keeps the first creation date, and
    sets the last active date to the latest batch an email appears in.
    """
    return merge_activity(history, span_activity(page_views))


def catch_up_merge(history: DataFrame, page_views: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Merge all missed batches from ``start`` to ``end`` in one run.

    Each row is dated by its own batch date, so the result equals merging the
    days one after another.
    """
    days = page_views.where(
        (F.col(BATCH_DATE) >= date_column(start)) & (F.col(BATCH_DATE) <= date_column(end))
    )
    return recompute_history(history, days)


def replace_batch(page_views: DataFrame, delivered: DataFrame, day: DateLike) -> DataFrame:
    """The batch feed with one day's rows replaced by those of a new delivery.

    Merging the result gives the history as if the old delivery had never
    been counted, however often the replacement is repeated.
    """
    columns = [EMAIL, PAGES, BATCH_DATE]
    others = page_views.where(~F.col(BATCH_DATE).eqNullSafe(date_column(day))).select(*columns)
    return others.unionByName(delivered.select(EMAIL, PAGES, date_column(day).alias(BATCH_DATE)))


def merge_change_set(history: DataFrame, batch: DataFrame, process_date: DateLike) -> DataFrame:
    """Rows of a daily merge that the batch touched, tagged 'update' or 'insert'.

    Replacing each updated history row by its merged row and adding the
    inserted rows gives the full merge result.
    """
    merged = merge_activity(history, daily_activity(batch, process_date), branch="_branch")
    return merged.where(F.col("_branch") != IDLE).select(
        *HISTORY_COLUMNS,
        F.when(F.col("_branch") == MATCHED, F.lit("update")).otherwise(F.lit("insert")).alias("change"),
    )


# --- the merge's stages, exposed one by one -------------------------------


def join_counts_to_history(counts: DataFrame, history: DataFrame) -> DataFrame:
    """Full outer join of per-email counts to the history on exact email equality.

    Output columns b_email, b_page_view, h_email, h_page_view, h_created_date,
    h_last_active: one row per matching pair, one per unmatched count with
    NULL history columns, and one per unmatched history row with NULL count
    columns.  NULL emails on either side never match.

    NULL-email rows stay out of the join and are added beside it.
    """
    b = counts.select(F.col(EMAIL).alias("b_email"), F.col(PAGE_VIEW).alias("b_page_view"))
    h = history.select(
        F.col(EMAIL).alias("h_email"),
        F.col(PAGE_VIEW).alias("h_page_view"),
        F.col(CREATED_DATE).alias("h_created_date"),
        F.col(LAST_ACTIVE).alias("h_last_active"),
    )
    keyed = b.where(F.col("b_email").isNotNull()).join(
        h.where(F.col("h_email").isNotNull()), F.col("h_email") == F.col("b_email"), "full"
    )
    return keyed.unionByName(b.where(F.col("b_email").isNull()), allowMissingColumns=True).unionByName(
        h.where(F.col("h_email").isNull()), allowMissingColumns=True
    )


def _has_batch_side() -> Column:
    # A count is never NULL for a batch group, so a NULL count means the row
    # has only a history side.
    return F.col("b_page_view").isNotNull()


def merged_email() -> Column:
    """Email of a joined row: the history's if it has a history side, else the batch's."""
    return F.when(_has_batch_side() & F.col("h_email").isNull(), F.col("b_email")).otherwise(F.col("h_email"))


def merged_page_view() -> Column:
    """Stored count plus the batch count, each NULL read as 0."""
    return F.coalesce(F.col("h_page_view"), F.lit(0)) + F.coalesce(F.col("b_page_view"), F.lit(0))


def merged_created_date(process_date: DateLike) -> Column:
    """Stored first-active date, else the process date for a row with a batch side."""
    return F.coalesce(F.col("h_created_date"), F.when(_has_batch_side(), date_column(process_date)))


def merged_last_active(process_date: DateLike) -> Column:
    """The process date for a row with a batch side, else the stored date."""
    return F.when(_has_batch_side(), date_column(process_date)).otherwise(F.col("h_last_active"))
