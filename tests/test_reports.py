"""Reports checked against rows worked out by hand."""

import datetime as dt

import pytest

from activity_ledger.operators import profile
from conftest import HISTORY_SCHEMA, VIEWS_SCHEMA, d, rows


def test_repeated_emails_become_one_row(spark):
    stored = [
        ("a@x", 2, d("2024-02-03"), d("2024-03-01")),
        ("a@x", None, d("2024-01-09"), None),
        ("A@x", None, None, None),
        (None, 1, None, None),
        (None, 1, None, None),
    ]
    got = profile.resolve_duplicate_keys(spark.createDataFrame(stored, HISTORY_SCHEMA))
    want = [("a@x", 2, d("2024-01-09"), d("2024-03-01")), *stored[2:]]
    assert rows(got) == rows(spark.createDataFrame(want, HISTORY_SCHEMA))


def test_churn_counts_users_not_seen_since(spark):
    stored = [
        ("a@x", 1, d("2024-02-03"), d("2024-03-01")),
        ("b@x", 1, d("2024-02-28"), None),
        ("c@x", 1, d("2024-03-01"), d("2024-03-01")),
        ("d@x", 1, None, None),
        (None, 1, d("2024-02-01"), d("2024-02-01")),
    ]
    got = profile.churn_by_cohort(spark.createDataFrame(stored, HISTORY_SCHEMA), "2024-03-01", "2024-03-02")
    feb, mar = d("2024-02-01"), d("2024-03-01")
    assert rows(got) == [(feb, mar, 2, 0), (feb, d("2024-03-02"), 2, 1), (mar, d("2024-03-02"), 1, 1)]


HISTORY = [
    ("a@x", 2, d("2024-02-03"), d("2024-02-20")),
    ("a@x", 3, d("2024-02-03"), d("2024-02-20")),
    ("A@x ", 1, d("2024-02-10"), d("2024-02-09")),
    ("b@x", None, d("2024-02-10"), d("2024-03-02")),
    ("b@x", None, d("2024-02-10"), d("2024-03-02")),
    ("c@x", 4, None, None),
    (None, 1, d("2024-02-01"), None),
]


def view(email, page, day, seen):
    return email, page, d(f"2024-03-{day:02}"), seen and dt.datetime.fromisoformat(f"2024-{seen}T10:00:00")


VIEWS = [
    view("a@x", "/p", 1, "03-01"),
    view("a@x", "/p", 1, "03-01"),
    view("A@X", "/p", 1, "02-28"),
    view(None, None, 1, None),
    view("b@x", "", 1, "03-02"),
    view("a@x", "/P", 2, "03-02"),
    view(None, None, 2, "03-02"),
    view(None, None, 2, "03-02"),
]


@pytest.fixture(scope="module")
def views(spark):
    return spark.createDataFrame(VIEWS, VIEWS_SCHEMA)


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(HISTORY, HISTORY_SCHEMA)


FIRST, SECOND = d("2024-03-01"), d("2024-03-02")


def test_daily_counts_take_emails_as_written(views):
    assert rows(profile.daily_view_counts(views)) == [(FIRST, 5, 3), (SECOND, 3, 1)]


def test_page_counts_keep_null_empty_and_case_apart(views):
    assert rows(profile.page_view_counts(views)) == [
        (FIRST, None, 1, 0), (FIRST, "", 1, 1), (FIRST, "/p", 3, 2), (SECOND, None, 2, 0), (SECOND, "/P", 1, 1),
    ]


def test_top_shares_count_null_and_break_ties_by_email(views):
    got = [tuple(r) for r in profile.top_emails_by_share(views, 3).collect()]
    assert got == [("a@x", 3, 3 / 8), (None, 3, 3 / 8), ("A@X", 1, 1 / 8)]


def test_batch_profile_counts_each_defect(views):
    # n_rows, null email, null page, empty page, null time, late, early, repeated
    assert rows(profile.batch_quality_profile(views)) == [(FIRST, 5, 1, 1, 1, 1, 1, 1, 1), (SECOND, 3, 2, 2, 0, 0, 0, 0, 1)]


def test_lateness_is_counted_in_calendar_days(views):
    # 2024 has a 29 February.
    assert rows(profile.late_arrivals(views)) == [(FIRST, -1, 1, 1), (FIRST, 0, 2, 1), (FIRST, 2, 1, 1), (SECOND, 0, 3, 1)]


def test_history_report_counts_each_defect(history):
    got = profile.history_quality_report(history, "2024-02-29").first().asDict()
    assert got == {
        "n_rows": 7, "null_email": 1, "null_page_view": 2, "null_created_date": 1, "null_last_active": 2,
        "dup_key_rows": 4, "repeated_rows": 1, "last_before_created": 1, "after_snapshot": 2,
    }


def test_repeated_history_keys_are_listed_with_their_sums(history):
    assert rows(profile.history_duplicate_keys(history)) == [("a@x", 2, 2, 5), ("b@x", 2, 1, None)]


def test_spellings_of_one_email_are_grouped(views, history):
    assert rows(profile.email_variant_collisions(views, history)) == [("a@x", 3, ["A@X", "A@x ", "a@x"], True)]


def visit(email, start, end, views, pages):
    return (email, dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end), views, pages)


@pytest.fixture
def long_evening(spark):
    seen = [
        ("a@x", "/one", "2024-03-01 23:10:00"),
        ("a@x", "/two", "2024-03-01 23:40:00"),  # exactly the pause
        ("a@x", "", "2024-03-02 00:09:59"),
        ("a@x", None, "2024-03-02 00:09:59"),
        ("a@x", "/one", "2024-03-02 00:39:59.000001"),  # just more than the pause
        ("a@x", "/one", "2024-03-02 00:39:59.000001"),
        ("A@x", None, "2024-03-01 23:10:00"),
        (None, "/one", "2024-03-01 23:10:00"),
        ("a@x", "/three", None),
    ]
    day = d("2024-03-02")
    return spark.createDataFrame([(e, p, day, t and dt.datetime.fromisoformat(t)) for e, p, t in seen], VIEWS_SCHEMA)


def test_visits_end_with_more_than_the_pause(long_evening):
    late = "2024-03-02 00:39:59.000001"
    other = visit("A@x", "2024-03-01 23:10:00", "2024-03-01 23:10:00", 1, 0)
    assert rows(profile.user_visits(long_evening)) == [
        other,
        visit("a@x", "2024-03-01 23:10:00", "2024-03-02 00:09:59", 4, 3),
        visit("a@x", late, late, 2, 1),
    ]
    assert rows(profile.user_visits(long_evening, 600)) == [other, visit("a@x", "2024-03-01 23:10:00", late, 6, 3)]
    assert rows(profile.user_visits(long_evening, 0)) == [
        other,
        visit("a@x", "2024-03-01 23:10:00", "2024-03-01 23:10:00", 1, 1),
        visit("a@x", "2024-03-01 23:40:00", "2024-03-01 23:40:00", 1, 1),
        visit("a@x", "2024-03-02 00:09:59", "2024-03-02 00:09:59", 2, 1),
        visit("a@x", late, late, 2, 1),
    ]


def test_visits_put_grouped_views_in_order_not_each_view(long_evening):
    plan = profile.user_visits(long_evening)._jdf.queryExecution().optimizedPlan().toString()
    innermost = plan.split("Window [")[-1]
    assert "Aggregate [" in innermost
