import contextlib
import datetime as dt
import io
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from activity_ledger.operators import merge
from conftest import BATCH_SCHEMA, HISTORY_SCHEMA, VIEWS_SCHEMA, d, rows


def python_merge(history, batch_emails, day):
    """Row-by-row statement of one daily merge, for checking the Spark plan."""
    counts = Counter(batch_emails)
    out, matched = [], set()
    for email, pv, created, last in history:
        n = counts.get(email) if email is not None else None
        if n is not None:
            matched.add(email)
            out.append((email, (pv or 0) + n, created if created is not None else day, day))
        else:
            out.append((email, pv or 0, created, last))
    for email, n in counts.items():
        if email is None or email not in matched:
            out.append((email, n, day, day))
    return out


def key(t):
    return tuple((x is not None, x) for x in t)


def test_golden_case(spark):
    batch = spark.createDataFrame(
        [("james@example.com", "home"), ("james@example.com", "about"), ("patricia@example.com", "home")], BATCH_SCHEMA
    )
    history = spark.createDataFrame(
        [
            ("james@example.com", 10, d("2020-01-01"), d("2020-07-04")),
            ("mary@example.com", 100, d("2020-02-04"), d("2020-02-04")),
            ("john@example.com", 1, d("2020-03-04"), d("2020-06-04")),
        ],
        HISTORY_SCHEMA,
    )
    got = rows(merge.incremental_merge(history, batch, "2020-07-21"))
    assert got == sorted(
        [
            ("james@example.com", 12, d("2020-01-01"), d("2020-07-21")),
            ("mary@example.com", 100, d("2020-02-04"), d("2020-02-04")),
            ("john@example.com", 1, d("2020-03-04"), d("2020-06-04")),
            ("patricia@example.com", 1, d("2020-07-21"), d("2020-07-21")),
        ],
        key=key,
    )


EDGE_BATCH = [
    ("both", "home"), ("both", "home"), ("both", None), ("BOTH", "home"), ("new", "home"),
    ("nodates", "home"), ("future", "home"), ("dup", "home"), (None, "home"), (None, "about"),
]
EDGE_HISTORY = [
    ("both", 5, d("2024-01-01"), d("2024-01-10")),
    ("idle", 7, d("2024-01-02"), d("2024-01-03")),
    ("blank", None, None, None),
    ("nodates", 2, None, None),
    ("future", 1, d("2024-02-01"), d("2024-02-05")),
    ("dup", 1, d("2024-01-04"), d("2024-01-05")),
    ("dup", 10, d("2024-01-06"), d("2024-01-07")),
    (None, 9, d("2024-01-08"), d("2024-01-09")),
]
EDGE_EXPECTED = [
    ("both", 8, d("2024-01-01"), d("2024-01-21")),
    ("BOTH", 1, d("2024-01-21"), d("2024-01-21")),
    ("new", 1, d("2024-01-21"), d("2024-01-21")),
    ("idle", 7, d("2024-01-02"), d("2024-01-03")),
    ("blank", 0, None, None),
    ("nodates", 3, d("2024-01-21"), d("2024-01-21")),
    ("future", 2, d("2024-02-01"), d("2024-01-21")),
    ("dup", 2, d("2024-01-04"), d("2024-01-21")),
    ("dup", 11, d("2024-01-06"), d("2024-01-21")),
    (None, 9, d("2024-01-08"), d("2024-01-09")),
    (None, 2, d("2024-01-21"), d("2024-01-21")),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_BATCH, BATCH_SCHEMA), spark.createDataFrame(EDGE_HISTORY, HISTORY_SCHEMA)


def test_edge_cases(edge):
    batch, history = edge
    assert rows(merge.incremental_merge(history, batch, "2024-01-21")) == sorted(EDGE_EXPECTED, key=key)


def test_replay_counts_twice_and_adds_null_row(edge):
    batch, history = edge
    once = merge.incremental_merge(history, batch, "2024-01-21")
    twice = rows(merge.incremental_merge(once, batch, "2024-01-21"))
    assert ("both", 11, d("2024-01-01"), d("2024-01-21")) in twice
    assert sum(1 for r in twice if r[0] is None) == 3


def test_empty_sides(spark, edge):
    batch, history = edge
    empty_batch = spark.createDataFrame([], BATCH_SCHEMA)
    got = rows(merge.incremental_merge(history, empty_batch, "2024-01-21"))
    assert got == sorted([(e, pv or 0, c, la) for e, pv, c, la in EDGE_HISTORY], key=key)
    empty_history = spark.createDataFrame([], HISTORY_SCHEMA)
    got = rows(merge.incremental_merge(empty_history, batch, "2024-01-21"))
    assert got == sorted(python_merge([], [e for e, _ in EDGE_BATCH], d("2024-01-21")), key=key)


def test_current_date_stamp(spark, edge):
    batch, history = edge
    today = spark.range(1).select(F.current_date()).first()[0]
    got = merge.incremental_merge(history, batch, F.current_date()).where("email = 'new'").first()
    assert got["created_date"] == today and got["last_active"] == today


def test_bad_process_date_is_refused(edge):
    batch, history = edge
    for bad in ["2024-02-30", "2024-3-01", " 2024-03-01", "20240301", None]:
        with pytest.raises(ValueError):
            merge.incremental_merge(history, batch, bad)


def test_join_stages_agree_with_merge(edge):
    batch, history = edge
    pairs = merge.join_counts_to_history(merge.count_by_key(batch), history)
    assert pairs.count() == len(EDGE_EXPECTED)
    stages = pairs.select(
        merge.merged_email().alias("email"),
        merge.merged_page_view().alias("page_view"),
        merge.merged_created_date("2024-01-21").alias("created_date"),
        merge.merged_last_active("2024-01-21").alias("last_active"),
    )
    assert rows(stages) == sorted(EDGE_EXPECTED, key=key)


def test_change_set_rebuilds_merge(edge):
    batch, history = edge
    changes = rows(merge.merge_change_set(history, batch, "2024-01-21"))
    kinds = Counter(r[4] for r in changes)
    assert kinds == {"update": 5, "insert": 3}
    untouched = [(e, pv or 0, c, la) for e, pv, c, la in EDGE_HISTORY if e in ("idle", "blank") or e is None]
    assert sorted(untouched + [r[:4] for r in changes], key=key) == sorted(EDGE_EXPECTED, key=key)


def random_inputs(seed, days=6):
    rng = random.Random(seed)
    pool = ["a@x", "b@x", "B@x", " a@x", "c@x", "d@x", "é@x", None]
    history = []
    for e in pool[:-1] + [None]:
        for _ in range(rng.choice([0, 1, 1, 2])):
            history.append(
                (e, rng.choice([None, 0, 3, 10]), rng.choice([None, d("2024-01-05")]), rng.choice([None, d("2024-02-20")]))
            )
    start = d("2024-03-01")
    views = []
    for i in range(days):
        day = start + dt.timedelta(days=i)
        for _ in range(rng.randint(0, 12)):
            views.append((rng.choice(pool), rng.choice(["p", None, ""]), day, None))
    return history, views, start, start + dt.timedelta(days=days - 1)


@pytest.mark.parametrize("seed", range(4))
def test_one_pass_equals_day_by_day(spark, seed):
    history, views, start, end = random_inputs(seed)
    expected = history
    day = start
    while day <= end:
        expected = python_merge(expected, [v[0] for v in views if v[2] == day], day)
        day += dt.timedelta(days=1)
    h = spark.createDataFrame(history, HISTORY_SCHEMA)
    v = spark.createDataFrame(views, VIEWS_SCHEMA)
    assert rows(merge.recompute_history(h, v)) == sorted(expected, key=key)
    assert rows(merge.catch_up_merge(h, v, start, end)) == sorted(expected, key=key)


def test_merge_plan_stays_on_the_jvm(spark, edge):
    batch, history = edge
    plan = merge.incremental_merge(history, batch, "2024-01-21")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_batch_filter_and_columns_reach_the_parquet_scan(spark, work):
    views = spark.createDataFrame(
        [("a@x", "p", d("2024-01-21"), None), ("b@x", "q", d("2024-01-20"), None)], VIEWS_SCHEMA
    )
    views.write.parquet(f"{work}/views")
    history = spark.createDataFrame(EDGE_HISTORY, HISTORY_SCHEMA)
    batch = merge.batch_for_date(spark.read.parquet(f"{work}/views"), "2024-01-21")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merge.incremental_merge(history, batch, "2024-01-21").explain()
    scans = [line for line in out.getvalue().splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "EqualTo(batch_date,2024-01-21)" in line
        assert "ReadSchema: struct<email:string,batch_date:date>" in line


def test_both_join_forms_give_equal_rows(spark):
    history = spark.createDataFrame(EDGE_HISTORY + [("u1@x", 3, d("2024-01-01"), None)] * 3, HISTORY_SCHEMA)
    batch = spark.createDataFrame([("u1@x", "p"), ("new@x", None), (None, "p"), ("u1@x", "p")], "email string, pages string")
    activity = merge.daily_activity(batch, "2024-01-21")
    one, two = (merge.merge_activity(history, activity, "branch", split_hot_keys=split) for split in (False, True))
    assert rows(one) == rows(two)


def test_a_redelivered_batch_replaces_the_old_one(spark):
    history, views, start, end = random_inputs(31, days=4)
    day = start + dt.timedelta(days=1)
    again = [("u1", "/p"), ("only-here", None), (None, None), (None, "/q")]
    h, v = spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(views, VIEWS_SCHEMA)
    delivered = spark.createDataFrame(again, BATCH_SCHEMA)
    want = [r for r in views if r[2] != day] + [(*r, day, None) for r in again]
    want = sorted(rows(merge.recompute_history(h, spark.createDataFrame(want, VIEWS_SCHEMA))), key=key)
    feed = merge.replace_batch(v, delivered, day)
    for corrected in (feed, merge.replace_batch(feed, delivered, day)):
        assert sorted(rows(merge.catch_up_merge(h, corrected, start, end)), key=key) == want
