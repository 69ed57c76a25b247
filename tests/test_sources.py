import os

import pytest
from activity_ledger.sources import catalog
from conftest import HISTORY_SCHEMA, rows


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_hive_format_needs_hive_support(spark):
    if catalog.has_hive_support(spark):
        pytest.skip("session has Hive support")
    df = spark.createDataFrame([("a", 1, None, None)], HISTORY_SCHEMA)
    with pytest.raises(RuntimeError):
        catalog.save_hive_table(df, "nohive_db.t")
    assert not catalog.database_exists(spark, "nohive_db")


def test_hive_job_refuses_and_leaves_nothing(spark, data_dir):
    from activity_ledger import jobs

    if catalog.has_hive_support(spark):
        pytest.skip("session has Hive support")
    with pytest.raises(RuntimeError):
        jobs.hive_format_overwrite(spark, f"{data_dir}/sf0.001", name="nohive_job_db.pageviews_hive")
    assert not catalog.database_exists(spark, "nohive_job_db")
