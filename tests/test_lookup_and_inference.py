import datetime as dt

from pyspark.sql import functions as F

from activity_ledger.operators import sketches
from activity_ledger.sources import catalog, lookup
from conftest import VIEWS_SCHEMA, rows


def rows_scanned(df):
    """Rows that the file scan of a filter-only query hands on."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_skips_files_and_equals_a_full_search(spark, work):
    email = F.concat(F.lit("user"), F.col("id") % 5000)
    views = spark.range(40000).select(
        F.when(F.col("id") % 3 > 0, email).otherwise("hot").alias("email"),
        F.lit("/").alias("pages"),
        F.lit(dt.date(2024, 3, 1)).alias("batch_date"),
        F.lit(None).cast("timestamp_ntz").alias("view_ts"),
    )
    lookup.store_for_lookup(views, f"{work}/views", files=12)
    stored = spark.read.parquet(f"{work}/views")
    users = spark.createDataFrame([("user17",), ("user17",), (None,), ("User18",), ("user4000",)], "email string")
    found = lookup.views_of(stored, users)
    assert rows(found) == rows(views.where(F.col("email").isin("user17", "user4000")))
    assert 0 < rows_scanned(found) < 40000 / 2
    assert lookup.views_of(stored, users.limit(0)).isEmpty()
    many = views.select("email").where("email <> 'hot'")
    assert lookup.views_of(stored, many).count() == views.where("email <> 'hot'").count()


def test_stored_sketches_follow_new_and_corrected_days(spark, work):
    def views(day, first, last):
        emails = spark.range(first, last).select(F.concat(F.lit("u"), "id").alias("email"))
        extra = spark.createDataFrame([(None,), ("",), ("",)], "email string")
        return emails.union(emails).union(extra).withColumn("batch_date", F.lit(dt.date(2024, 3, day)))

    def estimates():
        return {(r.batch_date.day, r.span_days): r.est_users for r in sketches.active_users_by_span(spark, work, (1, 7)).collect()}

    nobody = spark.createDataFrame([(None, dt.date(2024, 3, 20))], "email string, batch_date date")
    sketches.store_day_sketches(views(1, 0, 5000).union(views(3, 4000, 9000)).union(nobody), work)
    before = estimates()
    sketches.store_day_sketches(views(8, 0, 100), work)
    sketches.store_day_sketches(views(3, 0, 10), work)
    after = estimates()
    for got, exact in [
        (before, {(1, 1): 5001, (1, 7): 5001, (3, 1): 5001, (3, 7): 9001, (20, 1): 0, (20, 7): 0}),
        (after, {(1, 1): 5001, (1, 7): 5001, (3, 1): 11, (3, 7): 5001, (8, 1): 101, (8, 7): 101, (20, 1): 0, (20, 7): 0}),
    ]:
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_page_reports_on_hand_written_rows(spark):
    from activity_ledger.operators import profile

    def at(day, hour, minute):
        return dt.datetime(2024, 3, day, hour, minute)

    day = dt.date(2024, 3, 1)
    views = spark.createDataFrame(
        [
            ("a", "x", day, at(1, 23, 50)),
            ("a", "x", day, at(1, 23, 50)),
            ("a", "y", day, at(2, 0, 20)),
            ("a", "x", day, at(2, 0, 51)),
            ("b", "y", day, at(1, 8, 0)),
            ("b", "x", day, at(1, 8, 0)),
            ("b", None, day, at(1, 8, 1)),
            ("c", None, day, at(1, 9, 0)),
            ("d", "", day, None),
            (None, "x", day, at(1, 9, 0)),
        ],
        VIEWS_SCHEMA,
    )
    assert rows(profile.page_transitions(views)) == [("x", "y", 2, 2)]
    history = spark.createDataFrame([("b",), (None,)], "email string")
    assert rows(profile.entry_pages(views, history)) == [(None, 1, 0), ("x", 1, 1)]
