"""Words and rolling word n-grams as column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_rolling_hashes(df: DataFrame, words: str, n: int, name: str) -> DataFrame:
    """Add the hash of each run of ``n`` consecutive words as an array column, in order.

    An array of fewer than ``n`` words has none.  The words are hashed once and
    the runs are built from their hashes, which costs far less than hashing
    ``n`` strings at each place.
    """
    hashed = df.withColumn(name, F.transform(words, lambda w: F.xxhash64(w)))
    run = lambda i: F.xxhash64(*[F.get(F.col(name), i + k) for k in range(n)])
    starts = F.sequence(F.lit(0), F.size(name) - n)
    runs = F.when(F.size(name) >= n, F.transform(starts, run)).otherwise(F.array().cast("array<bigint>"))
    return hashed.withColumn(name, runs)
