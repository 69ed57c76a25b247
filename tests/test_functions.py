import datetime as dt

import pytest

from activity_ledger.functions import (
    is_valid_date_text,
    parse_process_date,
    strict_date,
)


def test_strict_date(spark):
    texts = ["2024-03-01", "2024-02-29", "2023-02-29", "2024-3-01", " 2024-03-01", "2024-03-01 ", "20240301",
             "2024-13-01", "2024/03/01", "+2024-03-01", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["d"], r["ok"]) for r in df.select("t", strict_date("t").alias("d"), is_valid_date_text("t").alias("ok")).collect()}
    assert got["2024-03-01"] == (dt.date(2024, 3, 1), True)
    assert got["2024-02-29"] == (dt.date(2024, 2, 29), True)
    for bad in texts[2:]:
        assert got[bad] == (None, False), bad


def test_parse_process_date():
    assert parse_process_date("2024-03-15") == dt.date(2024, 3, 15)
    assert parse_process_date(dt.date(2024, 3, 15)) == dt.date(2024, 3, 15)
    for bad in ["2024-02-30", "2024-3-1", "2024-03-15 ", "", None, dt.datetime(2024, 3, 15)]:
        with pytest.raises(ValueError):
            parse_process_date(bad)


def test_work_dirs_are_fresh_and_under_the_shared_root(spark):
    from activity_ledger.workspace import new_work_dir, shared_root

    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(shared_root(spark) + "/") and b.startswith(shared_root(spark) + "/")
