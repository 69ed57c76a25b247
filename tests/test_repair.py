import pytest

from activity_ledger.plans.repair import MONTH, repair_replica, store_by_month
from activity_ledger.sources import catalog
from conftest import HISTORY_SCHEMA, d, rows

JAN, FEB, MAR, APR = (d(f"2024-0{m}-01") for m in range(1, 5))


@pytest.fixture()
def table(spark):
    yield "repair_test.replica"
    catalog.drop_table(spark, "repair_test.replica")
    catalog.drop_database(spark, "repair_test")


def files_of(spark, table):
    found = spark.table(table).select(MONTH, "_metadata.file_path", "_metadata.file_modification_time").distinct()
    return {r[0]: tuple(r[1:]) for r in found.collect()}


def test_repair_rewrites_only_the_months_that_differ(spark, table):
    same = [("a", 1, d("2024-01-05"), None), ("a", 1, d("2024-01-05"), None), (None, None, d("2024-01-09"), JAN)]
    history = spark.createDataFrame(
        [*same, ("b", 2, d("2024-02-02"), MAR), ("b", 2, d("2024-02-02"), MAR), ("c", 3, APR, APR)], HISTORY_SCHEMA
    )
    replica = [*same, ("b", 9, d("2024-02-02"), MAR), ("b", 2, d("2024-02-02"), MAR), ("x", 1, MAR, None), ("y", 1, None, None)]
    store_by_month(spark.createDataFrame(replica, HISTORY_SCHEMA), table)
    before = files_of(spark, table)
    got = rows(repair_replica(history, table))
    assert got == [(None, 1, 0, 0), (JAN, 0, 0, 3), (FEB, 1, 1, 2), (MAR, 1, 0, 0), (APR, 0, 1, 1)]
    assert rows(spark.table(table).drop(MONTH)) == rows(history)
    after = files_of(spark, table)
    assert after[JAN] == before[JAN] and after[FEB] != before[FEB]
    assert rows(repair_replica(history, table)) == [(JAN, 0, 0, 3), (FEB, 0, 0, 2), (APR, 0, 0, 1)]
    assert files_of(spark, table) == after
    with pytest.raises(ValueError, match="schemas differ"):
        repair_replica(history.drop("email"), table)
