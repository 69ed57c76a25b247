"""Schemas of the activity ledger's data sets.

The batch feed is read from CSV with a fixed two-column schema that binds
columns by position; the history is a four-column table with one row per
user by convention only.  Every field is nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names of the batch feed and of the history.
EMAIL = "email"
PAGES = "pages"
PAGE_VIEW = "page_view"
CREATED_DATE = "created_date"
LAST_ACTIVE = "last_active"
BATCH_DATE = "batch_date"
VIEW_TS = "view_ts"

HISTORY_COLUMNS = [EMAIL, PAGE_VIEW, CREATED_DATE, LAST_ACTIVE]

PAGE_VIEWS_BATCH = T.StructType(
    [
        T.StructField(EMAIL, T.StringType(), True),
        T.StructField(PAGES, T.StringType(), True),
    ]
)

USER_PAGEVIEWS = T.StructType(
    [
        T.StructField(EMAIL, T.StringType(), True),
        T.StructField(PAGE_VIEW, T.LongType(), True),
        T.StructField(CREATED_DATE, T.DateType(), True),
        T.StructField(LAST_ACTIVE, T.DateType(), True),
    ]
)


def declared_fields(schema_fields: DataFrame, schema_name: str) -> DataFrame:
    """Rows of a schema registry for one schema, in position order.

    The registry has columns (schema_name, position, field_name, field_type,
    nullable).  Copies of a (schema_name, position) row are collapsed.
    """
    return (
        schema_fields.where(F.col("schema_name") == F.lit(schema_name))
        .select("position", "field_name", "field_type", "nullable")
        .dropDuplicates(["position"])
        .orderBy("position")
    )


def declared_schema(schema_fields: DataFrame, schema_name: str) -> T.StructType | None:
    """Build the StructType a registry declares for ``schema_name``.

    Returns None when the registry has no such schema.  A registry holds a
    handful of rows per schema, so the field list is brought to the driver to
    become reader metadata; no data rows are collected.
    """
    rows = declared_fields(schema_fields, schema_name).collect()
    if not rows:
        return None
    ddl = ", ".join(f"`{r.field_name}` {r.field_type}" for r in rows)
    parsed = T._parse_datatype_string(ddl)
    return T.StructType(
        [
            T.StructField(f.name, f.dataType, bool(r.nullable))
            for f, r in zip(parsed.fields, rows)
        ]
    )


def schema_ddl(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
