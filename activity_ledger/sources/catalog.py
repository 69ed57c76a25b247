"""Catalog operations: databases, managed and external tables.

Names are passed to Spark as bound identifiers, never spliced into SQL text.
Tables default to Parquet with ``USING parquet``, which needs no Hive
support; the Hive storage format is used only when asked for, and only in a
session that has Hive support.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from activity_ledger.schemas import schema_ddl


def split_table_name(name: str) -> tuple[str | None, str]:
    """(database, table) of a ``table`` or ``db.table`` name, lower-cased."""
    lowered = name.lower()
    if "." in lowered:
        db, table = lowered.split(".", 1)
        return db, table
    return None, lowered


def database_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> tuple[bool, bool]:
    """Create a database if it is absent; returns (existed_before, exists_after).

    A new database may be given a location, under which its managed tables
    are stored.
    """
    before = database_exists(spark, name)
    if location is None:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:n)", args={"n": name})
    else:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:n) LOCATION :loc", args={"n": name, "loc": location})
    return before, database_exists(spark, name)


def ensure_database_of(spark: SparkSession, table_name: str, location: str | None = None) -> None:
    """Create the database of a dotted table name if it is absent."""
    db, _ = split_table_name(table_name)
    if db is not None:
        ensure_database(spark, db, location)


def drop_table(spark: SparkSession, name: str) -> tuple[bool, bool]:
    """Drop a table if it exists; returns (existed_before, exists_after)."""
    before = table_exists(spark, name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:n)", args={"n": name})
    return before, table_exists(spark, name)


def drop_database(spark: SparkSession, name: str) -> tuple[bool, bool]:
    """Drop a database if it exists and is empty; returns (existed_before, exists_after).

    Contents are never removed by force: a database that still holds a
    table is left in place.
    """
    before = database_exists(spark, name)
    try:
        spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(:n) RESTRICT", args={"n": name})
    except AnalysisException:
        pass
    return before, database_exists(spark, name)


def save_table(df: DataFrame, name: str, file_format: str = "parquet", mode: str = "overwrite") -> None:
    """Create or replace a managed table from ``df``, creating its database if needed."""
    ensure_database_of(df.sparkSession, name)
    df.write.format(file_format).mode(mode).saveAsTable(name)


def has_hive_support(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def save_hive_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Save ``df`` as a table in the Hive storage format.

    Fails before anything is written when the session has no Hive support.
    """
    if not has_hive_support(df.sparkSession):
        raise RuntimeError("the Hive table format needs a session with Hive support")
    save_table(df, name, file_format="hive", mode=mode)


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    file_format: str = "parquet",
    bucket_column: str | None = None,
    buckets: int | None = None,
) -> None:
    """Declare a typed table over existing files; dropping it keeps the files."""
    ensure_database_of(spark, name)
    clustered = ""
    if buckets:
        if bucket_column not in schema.fieldNames():
            raise ValueError(f"bucket column {bucket_column!r} is not in the schema")
        clustered = f" CLUSTERED BY (`{bucket_column}`) INTO {int(buckets)} BUCKETS"
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:n) ({schema_ddl(schema)}) USING {_format_name(file_format)}{clustered} LOCATION :loc",
        args={"n": name, "loc": location},
    )


def point_table_at(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    bucket_column: str | None = None,
    buckets: int | None = None,
) -> None:
    """Make an external Parquet table read ``location``, creating it if absent.

    A table created with ``buckets`` declares its files hash-bucketed on
    ``bucket_column``, so scans of it are already partitioned for joins and
    aggregations on that column.
    """
    if table_exists(spark, name):
        spark.sql("ALTER TABLE IDENTIFIER(:n) SET LOCATION :loc", args={"n": name, "loc": location})
        spark.catalog.refreshTable(name)
    else:
        create_external_table(spark, name, schema, location, bucket_column=bucket_column, buckets=buckets)


def write_bucketed_files(df, location: str, bucket_column: str, buckets: int, scratch_table: str) -> None:
    """Write ``df`` as Parquet files hash-bucketed on ``bucket_column`` at ``location``.

    Spark's bucketed writer is reached through a table, so a scratch external
    table is declared for the write and dropped afterwards; the files stay.
    """
    ensure_database_of(df.sparkSession, scratch_table)
    df.write.format("parquet").bucketBy(buckets, bucket_column).option("path", location).mode(
        "errorifexists"
    ).saveAsTable(scratch_table)
    drop_table(df.sparkSession, scratch_table)


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None for a view."""
    rows = (
        spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:n)", args={"n": name})
        .where("col_name = 'Location'")
        .select("data_type")
        .collect()
    )
    return rows[0][0] if rows else None


def _format_name(file_format: str) -> str:
    if not file_format.replace("_", "").isalnum():
        raise ValueError(f"not a data source name: {file_format!r}")
    return file_format
