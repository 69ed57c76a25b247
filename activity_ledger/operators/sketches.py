"""Approximate answers with bounded memory.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna based ``percentile_approx``; both combine partial sketches
map-side, so no key is shuffled.

Heavy hitters use Spark's ``approx_top_k``, a mergeable frequent-items sketch,
so only one bounded sketch per task and group is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_ledger.schemas import BATCH_DATE, EMAIL

#: Sketches of distinct users keep 2 ** SKETCH_BITS registers.
SKETCH_BITS = 14


def approx_distinct_by(df: DataFrame, column: str, by: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group, as a double."""
    est = F.approx_count_distinct(column, rsd=rsd).cast("double").alias("est")
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per quantile q: a value of ``column`` whose rank is within N/accuracy of q*N."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return values.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.value").alias("value")
    )


def store_day_sketches(page_views: DataFrame, path: str) -> None:
    """Store one distinct-user sketch per ``batch_date`` of the given views.

    Summaries at ``path`` of days that the views do not hold stay as they are,
    so a new or corrected day needs only its own views.  Each sketch takes
    about 16 KB at most, however many users a day has.
    """
    # Sketches skip empty strings, so emails are counted by their hashes.
    user = F.when(F.col(EMAIL).isNotNull(), F.xxhash64(EMAIL))
    days = page_views.groupBy(BATCH_DATE).agg(F.hll_sketch_agg(user, SKETCH_BITS).alias("users"))
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_DATE).parquet(path)


def active_users_by_span(spark: SparkSession, path: str, span_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct users of the spans that end on each stored day, from the stored sketches alone.

    The standard error is 0.8% of the exact count.
    """
    days = spark.read.schema(f"users binary, {BATCH_DATE} date").parquet(path)
    spans = days.select(
        "users", BATCH_DATE, F.explode(F.array(*[F.lit(int(n)) for n in span_days])).alias("span_days")
    )
    # A day counts in every span that ends on it or up to span_days - 1 days later.
    ends = F.explode(F.sequence(F.col(BATCH_DATE), F.date_add(BATCH_DATE, F.col("span_days") - 1)))
    held = spans.select("users", "span_days", ends.alias(BATCH_DATE))
    return (
        held.join(days.select(BATCH_DATE), BATCH_DATE, "left_semi")
        .groupBy(BATCH_DATE, "span_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("est_users"))
    )


def heavy_hitters(
    df: DataFrame,
    item: str,
    by: Sequence[str] = (),
    min_share: float = 0.01,
    max_error: float = 0.001,
) -> DataFrame:
    """Items holding at least ``min_share`` of their group's rows, with estimated counts.

    Every item with at least ``min_share`` of the group's rows N is returned;
    no item with less than ``(min_share - max_error) * N`` is; each estimate
    ``est_views`` is within ``max_error * N`` of the true count.  NULL items are
    never returned but count in N.
    """
    most = math.ceil(1 / (min_share - max_error)) + 1
    tracked = math.ceil(4 / max_error)  # the sketch's error is 3.5 / tracked of the rows at most
    top = F.expr(f"approx_top_k(`{item}`, {most}, {tracked}) filter (where `{item}` is not null)")
    found = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), top.alias("_top"))
    each = found.select(*by, "_rows", F.explode("_top").alias("_hit"))
    return each.where(F.col("_hit.count") >= F.lit(min_share - max_error) * F.col("_rows")).select(
        *by, F.col("_hit.item").alias(item), F.col("_hit.count").alias("est_views")
    )
