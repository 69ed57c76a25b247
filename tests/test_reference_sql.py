"""The jobs against their reference SQL, on the odd tables and on the smallest scale."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from activity_ledger import jobs
from activity_ledger import reference_sql as sql

TABLES = [
    "page_views", "page_view_lines", "user_pageviews", "user_pageviews_mirror",
    "job_runs", "ingest_manifest", "schema_fields",
]

CASES = {
    "incremental_merge": sql.DAY_MERGED_HISTORY,
    "count_by_key": sql.DAY_COUNTS,
    "project_alias": sql.DAY_DELTA,
    "stamp_process_date": sql.DAY_BATCH_STAMPED,
    "full_outer_join": sql.DAY_JOIN,
    "coalesce_key": sql.DAY_MERGED_EMAILS,
    "add_counters": sql.DAY_MERGED_COUNTS,
    "first_seen_date": sql.DAY_MERGED_FIRST_SEEN,
    "last_active_date": sql.DAY_MERGED_LAST_ACTIVE,
    "cast_to_date": sql.RUN_DATES,
    "drop_columns": sql.HISTORY_WITHOUT_DATES,
    "merge_change_set": sql.DAY_CHANGE_SET,
    "full_recompute": sql.HISTORY_AFTER_ALL_BATCHES,
    "catch_up_merge": sql.END_OF_SPAN_HISTORY,
    "merge_branch_counts": sql.BRANCH_COUNTS,
    "dormant_users": sql.DORMANT_USERS,
    "top_users_by_views": sql.TOP_USERS,
    "user_activity_timeline": sql.ACTIVITY_TIMELINE,
    "run_parameter_resolution": sql.RESOLVED_RUNS,
    "daily_view_counts": sql.DAILY_VIEWS,
    "page_view_counts": sql.PAGE_VIEWS_PER_DAY,
    "top_emails_by_share": sql.TOP_EMAIL_SHARES,
    "batch_quality_profile": sql.BATCH_PROFILE,
    "late_arrivals": sql.LATE_ARRIVALS,
    "history_quality_report": sql.HISTORY_PROFILE,
    "history_duplicate_keys": sql.HISTORY_DUPLICATE_KEYS,
    "duplicate_key_resolution": sql.HISTORY_WITHOUT_REPEATED_KEYS,
    "user_visits": sql.USER_VISITS,
    "page_transitions": sql.PAGE_TRANSITIONS,
    "entry_pages": sql.ENTRY_PAGES,
    "user_lookup": sql.VIEWS_OF_USERS_ACTIVE_AFTER_THE_SPAN,
    "email_variant_collisions": sql.EMAIL_VARIANTS,
    "user_erasure": sql.ERASED_ROWS,
    "sort_all_columns": sql.CANONICAL_POSITIONS,
    "table_diff": sql.HISTORY_VS_MIRROR,
    "tables_equal": sql.HISTORY_VS_MIRROR_VERDICT,
    "table_diff_excluding": sql.HISTORY_VS_MIRROR_WITHOUT_LAST_ACTIVE,
    "keyed_table_diff": sql.HISTORY_VS_MIRROR_BY_EMAIL,
    "csv_header_check": sql.HEADER_CHECK,
    "manifest_validation": sql.MANIFEST_CHECK,
    "create_database": sql.MANIFEST_DATABASES_ENSURED,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def run_sql(tables_dir, text):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(text)
    return [c[0] for c in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    cols, want = run_sql(tables_dir, CASES[name])
    assert df.columns == cols
    got, expected = multiset(df.collect()), multiset(want)
    assert got == expected, f"spark only {list((got - expected).items())[:3]}, sql only {list((expected - got).items())[:3]}"


def test_chained_merge_matches_one_pass(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    assert jobs.merge_vs_recompute(spark, tables_dir).isEmpty()


def test_approximations_hold_their_bounds(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    _, exact = run_sql(tables_dir, "SELECT batch_date, count(DISTINCT email) FROM page_views GROUP BY 1")
    est = {r["batch_date"]: r["est_users"] for r in jobs.approx_daily_active_users(spark, tables_dir).collect()}
    for day, n in exact:
        assert abs(est[day] - n) <= 0.05 * n
    _, counts = run_sql(tables_dir, "SELECT email, count(*) FROM page_views WHERE email IS NOT NULL GROUP BY 1")
    _, total = run_sql(tables_dir, "SELECT count(*) FROM page_views")
    n = total[0][0]
    heavy = {r["email"]: r["est_views"] for r in jobs.approx_heavy_emails(spark, tables_dir).collect()}
    exact_counts = dict(counts)
    assert {e for e, c in counts if c >= 0.01 * n} <= set(heavy)
    for e, est in heavy.items():
        assert exact_counts[e] >= 0.009 * n and abs(exact_counts[e] - est) <= 0.001 * n


def test_declared_schema_check_over_both_tables(spark, data_dir):
    got = jobs.declared_schema_check(spark, f"{data_dir}/sf0.001").collect()
    assert sorted((r["table_name"], r["position"], r["actual_name"], r["actual_type"], r["matches"]) for r in got) == [
        (t, i + 1, n, ty, True)
        for t in ("user_pageviews", "user_pageviews_mirror")
        for i, (n, ty) in enumerate([("email", "string"), ("page_view", "bigint"), ("created_date", "date"),
                                     ("last_active", "date")])
    ]
