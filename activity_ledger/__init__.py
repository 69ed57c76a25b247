"""Incremental page-view activity analytics on Spark.

Daily batches of page views keyed by email are counted and merged into a
per-user history (running view count, first and last active date) and
written as Parquet snapshots.  Around that merge the package loads delivered
CSV files into catalog tables, checks and quarantines malformed input,
replays and resumes chains of daily runs, streams the merge, and compares
large tables without collecting them.
"""

from activity_ledger.operators.merge import (
    count_by_key,
    incremental_merge,
    merge_activity,
    recompute_history,
)

__all__ = ["count_by_key", "incremental_merge", "merge_activity", "recompute_history"]
