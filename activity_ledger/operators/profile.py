"""Reports over the batch feed and the history.

Each report is one or two aggregations.  Where a report needs exact distinct
counts or repeated-row counts, the rows are first grouped on their full
value, which collapses repeated rows and hot keys map-side before anything
is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from activity_ledger.functions.dates import date_column
from activity_ledger.functions.text import normalized_email
from activity_ledger.schemas import (
    BATCH_DATE,
    CREATED_DATE,
    EMAIL,
    HISTORY_COLUMNS,
    LAST_ACTIVE,
    PAGE_VIEW,
    PAGES,
    VIEW_TS,
)

DateLike = str | _dt.date | Column


def _count() -> Column:
    return F.count(F.lit(1))


def _sum_if(cond: Column, weight: str = "_n") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def daily_view_counts(page_views: DataFrame) -> DataFrame:
    """Per batch date: all rows, and distinct non-NULL emails as exact strings."""
    return page_views.groupBy(BATCH_DATE).agg(
        _count().alias("views"), F.countDistinct(EMAIL).alias("active_users")
    )


def page_view_counts(page_views: DataFrame) -> DataFrame:
    """Per batch date and exact page string (NULL its own group): rows and distinct emails."""
    return page_views.groupBy(BATCH_DATE, PAGES).agg(
        _count().alias("views"), F.countDistinct(EMAIL).alias("users")
    )


def top_emails_by_share(page_views: DataFrame, k: int = 10) -> DataFrame:
    """The k emails (NULL as one group) with the most rows, and their share of all rows.

    Ties break by email ascending, NULL last.  The total is a scalar
    subquery, computed once.
    """
    total = page_views.agg(_count())
    top = (
        page_views.groupBy(EMAIL)
        .agg(_count().alias("views"))
        .orderBy(F.desc("views"), F.asc_nulls_last(EMAIL))
        .limit(k)
    )
    return top.select(EMAIL, "views", (F.col("views") / total.scalar()).cast("double").alias("share"))


def batch_quality_profile(page_views: DataFrame) -> DataFrame:
    """Per batch date: volume, missing values, empty pages, late and early rows, repeats.

    Late rows have a view date before their batch date and early rows one
    after it, taking the date part of the stored timestamp as it is.
    """
    cols = [EMAIL, PAGES, BATCH_DATE, VIEW_TS]
    distinct_rows = page_views.groupBy(*cols).agg(_count().alias("_n"))
    view_day = F.to_date(F.col(VIEW_TS))
    return distinct_rows.groupBy(BATCH_DATE).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        _sum_if(F.col(EMAIL).isNull()).alias("null_email"),
        _sum_if(F.col(PAGES).isNull()).alias("null_pages"),
        _sum_if(F.col(PAGES) == "").alias("empty_pages"),
        _sum_if(F.col(VIEW_TS).isNull()).alias("null_view_ts"),
        _sum_if(view_day < F.col(BATCH_DATE)).alias("late_rows"),
        _sum_if(view_day > F.col(BATCH_DATE)).alias("early_rows"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
    )


def late_arrivals(page_views: DataFrame) -> DataFrame:
    """Rows per batch date by days between the view and its batch (negative when early)."""
    lag = F.date_diff(F.col(BATCH_DATE), F.to_date(F.col(VIEW_TS))).cast("int")
    return (
        page_views.where(F.col(VIEW_TS).isNotNull())
        .select(BATCH_DATE, lag.alias("lag_days"), EMAIL)
        .groupBy(BATCH_DATE, "lag_days")
        .agg(_count().alias("n_rows"), F.countDistinct(EMAIL).alias("n_emails"))
    )


def history_quality_report(history: DataFrame, snapshot_date: DateLike) -> DataFrame:
    """One row profiling the history's defects that change merge results."""
    a = date_column(snapshot_date)
    by_row = history.groupBy(*HISTORY_COLUMNS).agg(_count().alias("_n"))
    dup_keys = (
        history.where(F.col(EMAIL).isNotNull())
        .groupBy(EMAIL)
        .agg(_count().alias("_n"))
        .agg(_sum_if(F.col("_n") > 1))
    )
    return by_row.agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        _sum_if(F.col(EMAIL).isNull()).alias("null_email"),
        _sum_if(F.col(PAGE_VIEW).isNull()).alias("null_page_view"),
        _sum_if(F.col(CREATED_DATE).isNull()).alias("null_created_date"),
        _sum_if(F.col(LAST_ACTIVE).isNull()).alias("null_last_active"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("repeated_rows"),
        _sum_if(F.col(LAST_ACTIVE) < F.col(CREATED_DATE)).alias("last_before_created"),
        _sum_if((F.col(CREATED_DATE) > a) | (F.col(LAST_ACTIVE) > a)).alias("after_snapshot"),
    ).select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "null_email",
        "null_page_view",
        "null_created_date",
        "null_last_active",
        dup_keys.scalar().alias("dup_key_rows"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        "last_before_created",
        "after_snapshot",
    )


def history_duplicate_keys(history: DataFrame) -> DataFrame:
    """History emails stored on more than one row, with their distinct rows and summed count."""
    by_row = history.where(F.col(EMAIL).isNotNull()).groupBy(*HISTORY_COLUMNS).agg(_count().alias("_n"))
    return (
        by_row.groupBy(EMAIL)
        .agg(
            F.sum("_n").cast("bigint").alias("n_rows"),
            _count().alias("n_distinct"),
            F.sum(F.col(PAGE_VIEW) * F.col("_n")).cast("bigint").alias("total_page_view"),
        )
        .where(F.col("n_rows") > 1)
    )


def email_variant_collisions(page_views: DataFrame, history: DataFrame) -> DataFrame:
    """Users split across several exact-string emails by case or surrounding white space.

    Emails are reduced to distinct spellings on each side before they are
    grouped by their normalized form.
    """
    spellings = (
        page_views.where(F.col(EMAIL).isNotNull())
        .select(EMAIL, F.lit(False).alias("_h"))
        .unionByName(history.where(F.col(EMAIL).isNotNull()).select(EMAIL, F.lit(True).alias("_h")))
        .groupBy(EMAIL)
        .agg(F.max("_h").alias("_h"))
    )
    return (
        spellings.groupBy(normalized_email(EMAIL).alias("norm_email"))
        .agg(
            _count().alias("n_spellings"),
            F.sort_array(F.collect_list(EMAIL)).alias("spellings"),
            F.max("_h").alias("in_history"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def user_activity_timeline(page_views: DataFrame, history: DataFrame) -> DataFrame:
    """Per email and batch date: that day's views and the running total.

    The running total starts from the email's stored counts (NULL read as 0,
    every history row of the email added).  Rows are reduced to one per
    (email, day) before the window, so a hot email holds one row per day.
    """
    daily = page_views.where(F.col(EMAIL).isNotNull()).groupBy(EMAIL, BATCH_DATE).agg(_count().alias("views"))
    base = (
        history.where(F.col(EMAIL).isNotNull())
        .groupBy(EMAIL)
        .agg(F.sum(F.coalesce(F.col(PAGE_VIEW), F.lit(0))).alias("_base"))
    )
    upto = Window.partitionBy(EMAIL).orderBy(BATCH_DATE).rowsBetween(Window.unboundedPreceding, 0)
    return daily.join(base, on=EMAIL, how="left").select(
        EMAIL,
        BATCH_DATE,
        "views",
        (F.sum("views").over(upto) + F.coalesce(F.col("_base"), F.lit(0))).cast("bigint").alias("running_views"),
    )


def dormant_users(history: DataFrame, reference_date: DateLike, days: int) -> DataFrame:
    """History rows last active more than ``days`` days before the reference date."""
    r = date_column(reference_date)
    return history.where(
        F.col(LAST_ACTIVE).isNotNull() & (F.col(LAST_ACTIVE) < F.date_sub(r, days))
    ).select(*HISTORY_COLUMNS, F.date_diff(r, F.col(LAST_ACTIVE)).cast("int").alias("idle_days"))


def top_users_by_views(history: DataFrame, k: int = 100) -> DataFrame:
    """The k history rows with the most views, ranked 1..k; ties by email bytes."""
    top = (
        history.where(F.col(EMAIL).isNotNull())
        .select(EMAIL, PAGE_VIEW)
        .orderBy(F.desc_nulls_last(PAGE_VIEW), F.asc(EMAIL))
        .limit(k)
    )
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last(PAGE_VIEW), F.asc(EMAIL)))
    return top.select(rank.cast("int").alias("rank"), EMAIL, PAGE_VIEW)


def merge_branch_counts(history: DataFrame, page_views: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """For each day of a chain of daily merges: batch rows and rows per merge branch.

    The state before day D holds every history row, one row per email that
    first appeared on an earlier day of the chain, and one NULL-email row per
    earlier day with NULL emails.  A day's group for email e matches h(e) rows
    when e is stored h(e) > 0 times, one row when e first appeared earlier,
    and none otherwise.  So the counts follow from per-(email, day) activity
    and per-email history multiplicities without running the chain.
    """
    s, e = date_column(start), date_column(end)
    span = page_views.where((F.col(BATCH_DATE) >= s) & (F.col(BATCH_DATE) <= e))
    days = (
        span.groupBy(BATCH_DATE)
        .agg(_count().alias("batch_rows"), F.max(F.col(EMAIL).isNull().cast("int")).alias("_null_group"))
    )
    active = span.where(F.col(EMAIL).isNotNull()).groupBy(EMAIL, BATCH_DATE).agg(_count().alias("_c"))
    stored = history.where(F.col(EMAIL).isNotNull()).groupBy(EMAIL).agg(_count().alias("_h"))
    first = F.min(BATCH_DATE).over(Window.partitionBy(EMAIL))
    per_day = (
        active.join(stored, on=EMAIL, how="left")
        .select(BATCH_DATE, F.col("_h"), first.alias("_first"))
        .select(
            BATCH_DATE,
            F.when(F.col("_h").isNotNull(), F.col("_h"))
            .when(F.col("_first") < F.col(BATCH_DATE), F.lit(1))
            .otherwise(F.lit(0))
            .alias("_m"),
            (F.col("_h").isNull() & (F.col("_first") == F.col(BATCH_DATE))).cast("int").alias("_new"),
        )
        .groupBy(BATCH_DATE)
        .agg(F.sum("_m").alias("_matched"), F.sum("_new").alias("_new_keyed"))
    )
    calendar = page_views.sparkSession.range(1).select(F.explode(F.sequence(s, e)).alias(BATCH_DATE))
    n_history = history.agg(_count())
    # One row per day of the span: the running totals below see only that many rows.
    run = Window.orderBy(BATCH_DATE).rowsBetween(Window.unboundedPreceding, -1)
    joined = (
        calendar.join(days, on=BATCH_DATE, how="left")
        .join(per_day, on=BATCH_DATE, how="left")
        .select(
            BATCH_DATE,
            F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint").alias("batch_rows"),
            F.coalesce(F.col("_matched"), F.lit(0)).cast("bigint").alias("matched_rows"),
            (F.coalesce(F.col("_new_keyed"), F.lit(0)) + F.coalesce(F.col("_null_group"), F.lit(0)))
            .cast("bigint")
            .alias("new_rows"),
        )
    )
    before = n_history.scalar() + F.coalesce(F.sum("new_rows").over(run), F.lit(0))
    return joined.select(
        F.col(BATCH_DATE).alias("process_date"),
        "batch_rows",
        "matched_rows",
        (before - F.col("matched_rows")).cast("bigint").alias("idle_rows"),
        "new_rows",
    )


def resolve_duplicate_keys(history: DataFrame) -> DataFrame:
    """The history with one row per email, so that a merge credits each user once.

    Counts are summed and the dates are the widest stored.  Rows without an
    email match nothing in a merge and stay as they are.
    """
    rows = history.select(*HISTORY_COLUMNS)
    users = rows.where(F.col(EMAIL).isNotNull()).groupBy(EMAIL).agg(
        F.sum(PAGE_VIEW).alias(PAGE_VIEW),
        F.min(CREATED_DATE).alias(CREATED_DATE),
        F.max(LAST_ACTIVE).alias(LAST_ACTIVE),
    )
    return users.unionByName(rows.where(F.col(EMAIL).isNull()))


def churn_by_cohort(history: DataFrame, start: str, end: str) -> DataFrame:
    """Per month of first activity and later date, the cohort's users and those not seen since.

    Users without a first date belong to no cohort; those without a last date
    never count as churned.
    """
    users = resolve_duplicate_keys(history).where(F.col(EMAIL).isNotNull() & F.col(CREATED_DATE).isNotNull())
    by_dates = users.groupBy(CREATED_DATE, LAST_ACTIVE).agg(_count().alias("_n"))
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return (
        by_dates.select("*", F.explode(days).alias("batch_date"))
        .where(F.col(CREATED_DATE) < F.col("batch_date"))
        .groupBy(F.trunc(CREATED_DATE, "month").alias("cohort_month"), "batch_date")
        .agg(
            F.sum("_n").cast("bigint").alias("users"),
            F.sum(F.when(F.col(LAST_ACTIVE) < F.col("batch_date"), F.col("_n")).otherwise(0)).cast("bigint").alias("churned"),
        )
    )


def page_transitions(page_views: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """How often users go from one page to the next within ``pause_minutes``, and how many users do.

    Views without an email, a time or a page are left out, and copies of a
    view count once.  Views at the same time are taken in the order of their
    pages.  Views are put in order within each hour, so a user with very many
    of them is spread over tasks; an hour's last view is then followed by the
    first one of the user's next hour with any.
    """
    seen = page_views.where(F.col(EMAIL).isNotNull() & F.col(VIEW_TS).isNotNull() & F.col(PAGES).isNotNull())
    hour = [EMAIL, "_day", "_hour"]
    view = F.struct(VIEW_TS, PAGES)
    views = (
        seen.select(EMAIL, VIEW_TS, PAGES)
        .distinct()
        .select(EMAIL, VIEW_TS, PAGES, F.to_date(VIEW_TS).alias("_day"), F.hour(VIEW_TS).alias("_hour"))
    )
    within = Window.partitionBy(*hour).orderBy(VIEW_TS, PAGES)
    along = Window.partitionBy(EMAIL).orderBy("_day", "_hour")
    later = views.groupBy(*hour).agg(F.min(view).alias("_first")).select(*hour, F.lead("_first").over(along).alias("_later"))
    steps = (
        views.withColumn("_next", F.lead(view).over(within))
        .join(later, hour)
        .withColumn("_next", F.coalesce("_next", "_later"))
        .where(F.col(f"_next.{VIEW_TS}") - F.col(VIEW_TS) <= F.make_dt_interval(mins=F.lit(pause_minutes)))
    )
    per_user = steps.groupBy(F.col(PAGES).alias("from_page"), F.col(f"_next.{PAGES}").alias("to_page"), EMAIL).agg(
        _count().alias("_n")
    )
    return per_user.groupBy("from_page", "to_page").agg(
        F.sum("_n").cast("bigint").alias("transitions"), _count().alias("users")
    )


def entry_pages(page_views: DataFrame, history: DataFrame) -> DataFrame:
    """Pages on which users without a history row were first seen, and how many of them came back on a later day.

    Views without an email or a time are left out.  Of several first views at
    one time, the one with the smallest page counts, a missing page last.
    """
    seen = page_views.where(F.col(EMAIL).isNotNull() & F.col(VIEW_TS).isNotNull())
    page = F.struct(F.col(VIEW_TS).alias("at"), F.col(PAGES).isNull().alias("missing"), F.col(PAGES).alias("page"))
    users = seen.groupBy(EMAIL).agg(F.min(page).alias("_entry"), F.max(VIEW_TS).alias("_latest"))
    returned = F.to_date("_latest") > F.to_date("_entry.at")
    return (
        users.join(history.select(EMAIL), EMAIL, "left_anti")
        .groupBy(F.col("_entry.page").alias(PAGES))
        .agg(_count().alias("new_users"), F.count_if(returned).alias("returned"))
    )


def user_visits(page_views: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each user's views grouped into visits, which end with a pause of more than ``pause_minutes``.

    Views without an email or a time belong to no visit.  Time is cut into
    slots no longer than the pause, so a user's views in one slot always
    belong to one visit.  Only each slot's first and last view are put in
    order to find the visits, however many views a user has.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    length = f"{min(pause_minutes, 60)} minutes" if pause_minutes > 0 else "1 microsecond"
    views = page_views.where(F.col(EMAIL).isNotNull() & F.col(VIEW_TS).isNotNull()).select(
        EMAIL, PAGES, VIEW_TS, F.window(VIEW_TS, length)["start"].alias("_slot")
    )
    slot = [EMAIL, "_slot"]
    along = Window.partitionBy(EMAIL).orderBy("_slot")
    continues = F.coalesce(F.col("_from") - F.lag("_to").over(along) <= pause, F.lit(False))
    starts = (
        views.select(*slot, VIEW_TS)
        .repartition(*slot)  # few views share a slot: grouping them before the shuffle takes memory and saves little
        .groupBy(*slot)
        .agg(F.min(VIEW_TS).alias("_from"), F.max(VIEW_TS).alias("_to"))
        .withColumn("_start", F.when(~continues, F.col("_from")))
        .select(*slot, F.last("_start", ignorenulls=True).over(along).alias("started_at"))
    )
    return (
        views.join(starts, slot)
        .groupBy(EMAIL, "started_at")
        .agg(
            F.max(VIEW_TS).alias("ended_at"),
            _count().alias("views"),
            F.count_distinct(PAGES).alias("distinct_pages"),
        )
    )
