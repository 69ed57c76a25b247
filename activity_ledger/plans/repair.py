"""Bringing a drifted replica of the history back in line, part by part.

The replica is a catalog table split by the month of ``created_date``.  A
checksum per month tells which months differ.  Only those are compared row by
row and written anew; the files of all others stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_ledger.operators.compare import LEFT_ONLY, RIGHT_ONLY, assert_same_schema, table_diff
from activity_ledger.sources.catalog import ensure_database_of, table_location

MONTH = "created_month"


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.trunc("created_date", "month"))


def store_by_month(rows: DataFrame, table: str) -> None:
    """Store rows as the new catalog table ``table``, split by month; rows without a date form a part of their own."""
    ensure_database_of(rows.sparkSession, table)
    _with_month(rows).hint("rebalance", MONTH).write.format("parquet").partitionBy(MONTH).saveAsTable(table)


def month_checksums(history: DataFrame, replica: DataFrame) -> DataFrame:
    """Every month of either table, and whether both hold the same rows there by number and sum of 64-bit hashes."""
    columns = [c for c in history.columns if c != MONTH]
    # A hash passes over NULLs, so their places are hashed as well.
    row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    tagged = history.withColumn("_n", F.lit(1)).unionByName(replica.withColumn("_n", F.lit(-1)))
    sums = tagged.groupBy(MONTH).agg(F.sum("_n").alias("_rows"), F.sum(row_hash * F.col("_n")).alias("_hashes"))
    return sums.select(MONTH, ((F.col("_rows") == 0) & (F.col("_hashes") == 0)).alias("equal"))


def repair_replica(history: DataFrame, table: str) -> DataFrame:
    """Make ``table``, stored by :func:`store_by_month`, hold exactly the rows of ``history``.

    Returns per month of either table the rows removed and added, and the
    rows read back after the repair.  Differing schemas raise ValueError
    before anything is written.  A stopped repair can be run again.
    """
    spark = history.sparkSession
    stored = spark.table(table)
    assert_same_schema(history, stored.drop(MONTH))
    wanted = _with_month(history)
    months = month_checksums(wanted, stored).collect()  # one row per month
    changed = [r[MONTH] for r in months if not r["equal"]]

    def in_changed(rows: DataFrame) -> DataFrame:
        same: list[Column] = [F.col(MONTH).eqNullSafe(F.lit(m).cast("date")) for m in changed]
        return rows.where(reduce(lambda a, b: a | b, same, F.lit(False)))

    sides = table_diff(in_changed(wanted), in_changed(stored)).groupBy(MONTH)
    counts = sides.agg(
        F.count_if(F.col("side") == RIGHT_ONLY).alias("removed"), F.count_if(F.col("side") == LEFT_ONLY).alias("added")
    ).checkpoint(eager=True)
    # Written by location, as inserting into a table by name ignores this option and would replace all months.
    in_changed(wanted).hint("rebalance", MONTH).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(MONTH).parquet(table_location(spark, table))
    spark.sql("ALTER TABLE IDENTIFIER(:t) RECOVER PARTITIONS", args={"t": table})
    filled = {r[0] for r in in_changed(wanted).select(MONTH).distinct().collect()}
    for month in set(changed) - filled:
        value = "NULL" if month is None else f"DATE '{month}'"
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) DROP IF EXISTS PARTITION ({MONTH} = {value})", args={"t": table})
    spark.catalog.refreshTable(table)

    every = spark.createDataFrame([(r[MONTH],) for r in months], f"{MONTH} date")
    now = spark.table(table).groupBy(MONTH).agg(F.count(F.lit(1)).alias("n_rows"))
    for found in (counts, now):
        other = found.withColumnRenamed(MONTH, "_month")
        every = every.join(other, F.col(MONTH).eqNullSafe(F.col("_month")), "left").drop("_month")
    return every.fillna(0, ["removed", "added", "n_rows"])
