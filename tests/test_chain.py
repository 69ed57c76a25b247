import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from activity_ledger import jobs
from activity_ledger.operators import merge, profile
from activity_ledger.plans import chain
from conftest import HISTORY_SCHEMA, VIEWS_SCHEMA, rows
from test_merge import key, python_merge, random_inputs


def python_chain(history, views, start, end):
    states, state, day = {}, history, start
    while day <= end:
        state = python_merge(state, [v[0] for v in views if v[2] == day], day)
        states[day] = state
        day += dt.timedelta(days=1)
    return states


def frames(spark, seed):
    history, views, start, end = random_inputs(seed, days=5)
    return history, views, start, end, spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(views, VIEWS_SCHEMA)


def test_chain_writes_every_day_and_matches_python(spark, work):
    history, views, start, end, h, v = frames(spark, 7)
    states = python_chain(history, views, start, end)
    latest = chain.run_chain(spark, h, v, start, end, work)
    assert rows(spark.read.parquet(latest)) == sorted(states[end], key=key)
    series = chain.snapshot_series(spark, work).collect()
    for day, state in states.items():
        got = sorted((tuple(r)[1:] for r in series if r["snapshot_date"] == day), key=key)
        assert got == sorted(state, key=key)


def test_resume_after_stop_counts_nothing_twice(spark, work):
    history, views, start, end, h, v = frames(spark, 3)
    expected = python_chain(history, views, start, end)[end]
    first = chain.run_chain(spark, h, v, start, end, work, max_days=2)
    # A snapshot of the third day that was written but never recorded, as if the job died.
    day3 = start + dt.timedelta(days=2)
    merge.incremental_merge(spark.read.parquet(first), merge.batch_for_date(v, day3), day3).write.parquet(
        f"{work}/snapshot_date={day3.isoformat()}/attempt=lost"
    )
    chain.run_chain(spark, h, v, start, end, work, max_days=1)
    chain.run_chain(spark, h, v, start, end, work)
    latest = chain.run_chain(spark, h, v, start, end, work)
    assert rows(spark.read.parquet(latest)) == sorted(expected, key=key)
    assert chain.completed_days(spark, work).count() == (end - start).days + 1


def test_chain_repoints_history_table(spark, work):
    history, views, start, end, h, v = frames(spark, 5)
    latest = chain.run_chain(spark, h, v, start, end, work, history_table="chain_db.history")
    try:
        assert rows(spark.table("chain_db.history")) == rows(spark.read.parquet(latest))
    finally:
        spark.sql("DROP TABLE IF EXISTS chain_db.history")
        spark.sql("DROP DATABASE IF EXISTS chain_db")


def test_branch_counts_follow_the_chain(spark):
    history, views, start, end, h, v = frames(spark, 11)
    states = python_chain(history, views, start, end)
    got = {r["process_date"]: tuple(r)[1:] for r in profile.merge_branch_counts(h, v, start, end).collect()}
    before = history
    for day, after in states.items():
        batch = [x[0] for x in views if x[2] == day]
        keys = {e for e in batch if e is not None}
        matched = sum(1 for r in before if r[0] in keys)
        new = len(after) - len(before)
        assert got[day] == (len(batch), matched, len(before) - matched, new), day
        before = after


def test_dormant_and_top_users(spark):
    h = spark.createDataFrame(
        [("a", 5, None, dt.date(2024, 1, 1)), ("b", 9, None, dt.date(2024, 3, 29)), ("c", 9, None, None),
         (None, 50, None, dt.date(2023, 1, 1)), ("a", 5, None, dt.date(2024, 1, 1))],
        HISTORY_SCHEMA,
    )
    dormant = rows(profile.dormant_users(h, "2024-03-30", 30))
    assert [(r[0], r[4]) for r in dormant] == [(None, 454), ("a", 89), ("a", 89)]
    top = profile.top_users_by_views(h, 3).orderBy("rank").collect()
    assert [(r["rank"], r["email"], r["page_view"]) for r in top] == [(1, "b", 9), (2, "c", 9), (3, "a", 5)]


def test_timeline_runs_from_stored_count(spark):
    h = spark.createDataFrame([("a", 5, None, None), ("a", None, None, None), ("b", 1, None, None)], HISTORY_SCHEMA)
    v = spark.createDataFrame(
        [("a", "p", dt.date(2024, 3, 2), None), ("a", "p", dt.date(2024, 3, 1), None), ("a", None, dt.date(2024, 3, 2), None),
         ("c", "p", dt.date(2024, 3, 1), None), (None, "p", dt.date(2024, 3, 1), None)],
        VIEWS_SCHEMA,
    )
    got = rows(profile.user_activity_timeline(v, h))
    assert got == [("a", dt.date(2024, 3, 1), 1, 6), ("a", dt.date(2024, 3, 2), 2, 8), ("c", dt.date(2024, 3, 1), 1, 1)]


def test_bucketed_chain_joins_history_without_shuffling_it(spark, work):
    history, views, start, end, h, v = frames(spark, 13)
    expected = python_chain(history, views, start, end)[end]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = chain.run_chain(spark, h, v, start, end, work, history_table="bucket_db.history", buckets=buckets)
    try:
        assert rows(spark.read.parquet(latest)) == sorted(expected, key=key)
        previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            merged = merge.incremental_merge(spark.table("bucket_db.history"), merge.batch_for_date(v, end), end)
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                merged.explain()
            plan = out.getvalue()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        keyed_scans = [line for line in plan.splitlines() if "bucket_db.history" in line and "IsNotNull(email)" in line]
        assert keyed_scans and all("Bucketed: true" in line for line in keyed_scans)
        # Only the day's batch is exchanged, once, for its aggregate and the join alike.
        assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.sql("DROP TABLE IF EXISTS bucket_db.history")
        spark.sql("DROP DATABASE IF EXISTS bucket_db")


def test_chain_jobs_leave_the_catalog_as_it_was(spark, data_dir):
    before = {db.name for db in spark.catalog.listDatabases()}
    series = jobs.snapshot_series(spark, f"{data_dir}/sf0.001", "2024-03-01", "2024-03-02")
    assert {db.name for db in spark.catalog.listDatabases()} == before
    assert series.select("snapshot_date").distinct().count() == 2


def attempts(spark, root):
    """Days of the snapshot folders that hold any file."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    found = files.selectExpr("regexp_extract(path, 'snapshot_date=([^/]+)/attempt', 1) as day").where("day != ''")
    return sorted(r[0] for r in found.distinct().collect())


def test_expired_snapshots_are_deleted_and_change_no_history(spark, work):
    history, views, start, end, h, v = frames(spark, 11)
    expected = python_chain(history, views, start, end)
    days = sorted(expected)
    chain.run_chain(spark, h, v, start, end, work, max_days=4, keep=2, keep_dates=[days[0]])
    assert attempts(spark, work) == [str(d) for d in (days[0], days[2], days[3])]
    got = {r["snapshot_date"]: (r["kept"], r["n_rows"]) for r in chain.snapshot_retention(spark, work).collect()}
    assert got == {d: (d != days[1], None if d == days[1] else len(expected[d])) for d in days[:4]}
    # A restart goes on from the newest snapshot, and leaves those of the earlier call alone.
    latest = chain.run_chain(spark, h, v, start, end, work, keep=0)
    assert rows(spark.read.parquet(latest)) == sorted(expected[end], key=key)
    assert attempts(spark, work) == [str(d) for d in (days[0], *days[2:])]
    assert {r[0] for r in chain.snapshot_series(spark, work).select("snapshot_date").distinct().collect()} == {days[0], *days[2:]}


def test_a_failed_write_leaves_no_half_written_snapshot(spark, work):
    history, views, start, end, h, v = frames(spark, 12)
    day2 = start + dt.timedelta(days=1)
    fails = spark.createDataFrame([("x", "p", day2, None)], VIEWS_SCHEMA).withColumn("email", F.expr("raise_error('disk lost')").cast("string"))
    broken = v.unionByName(fails)
    with pytest.raises(Exception, match="disk lost"):
        chain.run_chain(spark, h, broken, start, end, work)
    assert attempts(spark, work) == [str(start)]
    latest = chain.run_chain(spark, h, v, start, end, work)
    assert rows(spark.read.parquet(latest)) == sorted(python_chain(history, views, start, end)[end], key=key)
