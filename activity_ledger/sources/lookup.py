"""Page views stored so that a few users' views are found without reading the rest.

Files hold the views in the order of their emails, with Bloom filters on the
email column.  A lookup by exact email then skips every file and row group
whose range or filter rules the email out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_ledger.schemas import EMAIL

#: Up to this many users are looked up by filters that reach the Parquet files.
FEW_USERS = 200
ROW_GROUP_BYTES = 16 << 20


def store_for_lookup(page_views: DataFrame, path: str, files: int | None = None) -> None:
    """Store all views at the new location ``path``, ordered by email.

    A row id breaks ties, so one user's many views can fill several files.
    Their number is Spark's choice unless ``files`` is given.
    """
    (
        page_views.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*([files] if files else []), EMAIL, "_tie")
        .sortWithinPartitions(EMAIL)
        .drop("_tie")
        .write.option(f"parquet.bloom.filter.enabled#{EMAIL}", "true")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .parquet(path)
    )


def views_of(stored: DataFrame, users: DataFrame) -> DataFrame:
    """The stored views of the users in ``users``' email column, as exact strings.

    Repeated and NULL emails in the list change nothing.  A list of more than
    ``FEW_USERS`` is joined instead, with the same result.
    """
    wanted = users.where(F.col(EMAIL).isNotNull()).select(EMAIL).distinct()
    few = [r[0] for r in wanted.limit(FEW_USERS + 1).collect()]
    if len(few) > FEW_USERS:
        return stored.join(wanted, EMAIL, "left_semi")
    # Separate comparisons, as a long IN list reaches the files only as a range.
    return stored.where(reduce(lambda a, b: a | b, [F.col(EMAIL) == e for e in few], F.lit(False)))
