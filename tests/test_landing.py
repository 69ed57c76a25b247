"""Jobs on delivered files: backfill, compaction and the expected-output test, with rows made up for them."""

import contextlib
import io
import os

import pytest
from conftest import HISTORY_SCHEMA, d, rows
from pyspark.sql import functions as F
from activity_ledger.operators import merge
from activity_ledger.plans import backfill, compaction
from activity_ledger.sources import catalog

LANDED = {
    "2024-03-02/a.csv": ["email,pages", "ann@x,home", "ann@x,home", "bob@x,faq,extra", ",home", '"cy, jr@x",home'],
    "2024-03-01/deep/er/b.csv": ["email,pages", "ann@x,home", "dee@x,", "", 'open",home'],
    "2024-03-03/swapped.csv": ["pages,email", "home,eve@x"],
    "2024-03-04/c.csv": ["﻿email , pages", "ann@x,home", ",home"],
    "undated/d.csv": ["email,pages", "fay@x,home"],
    "2024-03-05/empty.csv": [],
}
HISTORY = [("ann@x", 5, d("2024-01-01"), d("2024-02-01")), ("ann@x", None, None, None), ("old@x", 2, d("2024-01-01"), None), (None, 1, None, None)]


@pytest.fixture()
def history_table(spark):
    name = "landing_db.history"
    catalog.save_table(spark.createDataFrame(HISTORY, HISTORY_SCHEMA), name)
    yield name
    catalog.drop_table(spark, name)
    catalog.drop_database(spark, "landing_db")


def land(folder, files):
    for path, lines in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "w", encoding="utf-8") as f:
            f.writelines(line + "\n" for line in lines)


def test_backfill_starts_from_the_folder_alone(spark, tmp_path, history_table):
    land(tmp_path / "landing", LANDED)
    out = backfill.run_backfill(spark, f"{tmp_path}/landing", history_table, f"{tmp_path}/out", f"{tmp_path}/bad")
    assert rows(spark.read.parquet(out)) == rows(
        spark.createDataFrame(
            [
                ("ann@x", 9, d("2024-01-01"), d("2024-03-04")),
                ("ann@x", 4, d("2024-03-01"), d("2024-03-04")),
                ("old@x", 2, d("2024-01-01"), None),
                (None, 1, None, None),
                (None, 1, d("2024-03-02"), d("2024-03-02")),
                (None, 1, d("2024-03-04"), d("2024-03-04")),
                ("cy, jr@x", 1, d("2024-03-02"), d("2024-03-02")),
                ("dee@x", 1, d("2024-03-01"), d("2024-03-01")),
            ],
            HISTORY_SCHEMA,
        )
    )
    bad = spark.read.parquet(f"{tmp_path}/bad").select(F.regexp_extract("file_path", r"[^/]+$", 0), "line_no", "reason", "line")
    assert rows(bad) == [
        ("a.csv", 4, "field_count", "bob@x,faq,extra"),
        ("b.csv", 4, "blank", ""),
        ("b.csv", 5, "unbalanced_quote", 'open",home'),
        ("d.csv", 2, "no_batch_date", None),
        ("swapped.csv", 2, "bad_header", "home,eve@x"),
    ]


def test_backfill_equals_merging_day_by_day(spark, tmp_path, history_table):
    files = {
        f"2024-03-{day:02}/part-{part}.csv": ["email,pages", *[f"u{(i * day + part) % 13}@x,p{i}" for i in range(20)], ",p"]
        for day in range(1, 6)
        for part in range(2)
    }
    land(tmp_path / "landing", files)
    out = backfill.run_backfill(spark, f"{tmp_path}/landing", history_table, f"{tmp_path}/out", f"{tmp_path}/bad")
    history = spark.table(history_table)
    for day in range(1, 6):
        batch = [tuple(x or None for x in line.split(",")) for path, ls in files.items() if f"03-{day:02}/" in path for line in ls[1:]]
        history = merge.incremental_merge(history, spark.createDataFrame(batch, "email string, pages string"), f"2024-03-{day:02}")
    assert rows(spark.read.parquet(out)) == rows(history)


def test_backfill_protects_its_inputs(spark, tmp_path, history_table):
    land(tmp_path / "landing", LANDED)
    for out, bad in (("landing/out", "bad"), ("out", "landing"), ("out", "out/bad")):
        with pytest.raises(ValueError, match="overlaps"):
            backfill.run_backfill(spark, f"{tmp_path}/landing", history_table, f"{tmp_path}/{out}", f"{tmp_path}/{bad}")


def test_compacted_history_is_merged_without_a_shuffle(spark, work):
    stored = [(f"u{i % 300}@x", i, None, d("2024-02-01")) for i in range(900)] + [(None, 1, None, None)] * 7 + [("", 2, None, None)]
    history = spark.createDataFrame(stored, HISTORY_SCHEMA).repartition(7)
    name = "compact_db.history"
    compaction.compact_history(history, name, work, buckets=16)
    try:
        got = compaction.read_with_buckets(spark, name)
        assert rows(got.drop("bucket")) == rows(history)
        assert got.where(F.col("bucket") != F.pmod(F.hash("email"), F.lit(16))).isEmpty()
        assert got.select("bucket").distinct().count() == 16
        assert got.select("bucket", F.input_file_name()).distinct().count() == 16

        batch = spark.createDataFrame([("u1@x", "p"), ("new@x", "p"), (None, "p")], "email string, pages string")
        merged = merge.incremental_merge(spark.table(name), batch, "2024-03-01")
        assert rows(merged) == rows(merge.incremental_merge(history, batch, "2024-03-01"))
        settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
        before = {k: spark.conf.get(k) for k in settings}
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            text = io.StringIO()
            with contextlib.redirect_stdout(text):
                merge.incremental_merge(spark.table(name), batch, "2024-03-01").explain()
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)
        assert "Bucketed: true" in text.getvalue()
        # The only exchange is that of the day's batch.
        assert text.getvalue().count("Exchange hashpartitioning") == 1
    finally:
        catalog.drop_table(spark, name)
        catalog.drop_database(spark, "compact_db")


MANIFEST = "dataset string, file_path string, schema_name string, file_format string, options array<string>"
FIELDS = [("views", 1, "email", "string"), ("views", 2, "pages", "string")] + [
    ("history", i, name, kind)
    for i, (name, kind) in enumerate([("email", "string"), ("page_view", "bigint"), ("created_date", "date"), ("last_active", "date")], 1)
]
