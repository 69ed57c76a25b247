"""Erasing users from every table that stores their email.

Case and surrounding white space do not matter when a row names a user.  Each
table is written anew without the rows that name a requested user, then read
back and checked.  All other rows stay as stored, those without an email too.

The old tables are left alone: point readers at the new ones, then delete the
old files and any copies kept elsewhere, which still hold the erased rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_ledger.functions.text import normalized_email
from activity_ledger.schemas import EMAIL

USER = "norm_email"


@dataclass(frozen=True)
class Holding:
    """A table that names users in its string column ``column``.

    The column holds one email or, if ``delimited``, a raw CSV line of which
    any field may be one.  A line is cut at every comma and its quotes are
    dropped, so malformed lines are searched as well.
    """

    rows: DataFrame
    column: str
    delimited: bool = False

    def naming(self, users: DataFrame) -> DataFrame:
        """Values of the column that name one of ``users``: (value, norm_email, n), n being the rows with that value."""
        value = F.col(self.column)
        # Equal values are counted before they are cut up, so a value on very many rows is handled once.
        counted = self.rows.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        if self.delimited:
            fields = F.split(F.replace("value", F.lit('"'), F.lit("")), ",", -1)
            named = F.explode(F.array_distinct(F.transform(fields, normalized_email)))
        else:
            named = normalized_email("value")
        return counted.select("value", named.alias(USER), "n").join(users, USER, "left_semi")


def requested_users(requests: DataFrame) -> DataFrame:
    """The users that the ``email`` column of ``requests`` names, each once; an empty email names nobody."""
    return requests.select(normalized_email(EMAIL).alias(USER)).where(F.col(USER) != "").distinct()


def erase_users(tables: Mapping[str, Holding], users: DataFrame, output: str) -> DataFrame:
    """Write each table to ``<output>/<name>`` without the rows that name one of ``users``.

    ``users`` comes from :func:`requested_users`.  Returns one row per user
    with the rows erased from each table, in a column named like the table; a
    row that names several users counts for each.  Existing outputs are never
    overwritten.  Raises RuntimeError if a new table still names a user.
    """
    spark = users.sparkSession
    users = users.persist()
    found = {name: table.naming(users).persist() for name, table in tables.items()}
    try:
        for name, table in tables.items():
            erased = found[name].select(F.col("value").alias(table.column)).distinct()
            path = f"{output}/{name}"
            table.rows.join(erased, table.column, "left_anti").select(*table.rows.columns).write.parquet(path)
            if not replace(table, rows=spark.read.parquet(path)).naming(users).isEmpty():
                raise RuntimeError(f"{path} still names an erased user")
        counts = [f.select(USER, F.lit(name).alias("table"), "n") for name, f in found.items()]
        every = reduce(DataFrame.unionByName, counts, users.select(USER, F.lit("").alias("table"), F.lit(0).alias("n")))
        per_table = [F.sum(F.when(F.col("table") == name, F.col("n")).otherwise(0)).alias(name) for name in tables]
        return every.groupBy(USER).agg(*per_table).checkpoint()
    finally:
        for df in (users, *found.values()):
            df.unpersist()
