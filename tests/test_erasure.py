from activity_ledger.plans.erasure import Holding, erase_users, requested_users
from conftest import rows


def test_erases_every_spelling_and_keeps_all_other_rows(spark, work):
    requests = spark.createDataFrame([(" Ann@x.org",), ("bob@x.org",), ("BOB@X.ORG ",), ("  ",), (None,), ("gone@x.org",)], "email string")
    users = requested_users(requests)
    # Made-up users and lines for this test, some lines malformed on purpose.
    views = [("ann@x.org", 1), ("ANN@x.org　", 2), ("ann@x.org", 1), ("joann@x.org", 3), (None, 4), ("", 5), (" ", 6)]
    lines = [
        ("ann@x.org,/a",), ('"ann@x.org",/a',), ("/a, BOB@x.org ,ann@x.org,ann@x.org",), ('bob@x.org"/a',),
        ('"bob@x.org,/never closed',), ("joann@x.org,/bob",), ("",), (None,), ("email,pages",),
    ]
    tables = {
        "views": Holding(spark.createDataFrame(views, "email string, n int"), "email"),
        "lines": Holding(spark.createDataFrame(lines, "line string"), "line", delimited=True),
        "none": Holding(spark.createDataFrame([], "value string, norm_email string"), "value"),
    }
    got = erase_users(tables, users, f"{work}/first")
    assert got.columns == ["norm_email", "views", "lines", "none"]
    assert rows(got) == [("ann@x.org", 3, 3, 0), ("bob@x.org", 0, 2, 0), ("gone@x.org", 0, 0, 0)]
    kept = {name: spark.read.parquet(f"{work}/first/{name}") for name in tables}
    assert rows(kept["views"]) == [(None, 4), ("", 5), (" ", 6), ("joann@x.org", 3)]
    assert rows(kept["lines"]) == [(None,), ("",), ('bob@x.org"/a',), ("email,pages",), ("joann@x.org,/bob",)]
    # The same requests, run again, erase nothing.
    again = {name: Holding(kept[name], table.column, table.delimited) for name, table in tables.items()}
    assert all(r[1:] == (0, 0, 0) for r in rows(erase_users(again, users, f"{work}/second")))
    assert all(rows(spark.read.parquet(f"{work}/second/{name}")) == rows(kept[name]) for name in tables)
