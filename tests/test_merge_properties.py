"""Invariants of the merge over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from activity_ledger.operators import merge
from conftest import BATCH_SCHEMA, HISTORY_SCHEMA

KEYS = ["a@x", "b@x", "A@x", " a@x", "ä@x"]
DAY = dt.date(2024, 3, 15)

history_rows = st.dictionaries(
    st.sampled_from(KEYS),
    st.tuples(st.one_of(st.none(), st.integers(0, 50)), st.sampled_from([None, dt.date(2024, 1, 1), dt.date(2024, 4, 1)])),
    max_size=len(KEYS),
)
batch_rows = st.lists(st.tuples(st.sampled_from(KEYS + [None]), st.sampled_from(["home", "", None])), max_size=15)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=history_rows, batch=batch_rows)
def test_totals_and_keys_are_preserved(spark, history, batch):
    h = spark.createDataFrame([(k, pv, c, c) for k, (pv, c) in history.items()], HISTORY_SCHEMA)
    b = spark.createDataFrame(batch, BATCH_SCHEMA)
    out = merge.incremental_merge(h, b, DAY).collect()
    assert sum(r["page_view"] for r in out) == sum(pv or 0 for pv, _ in history.values()) + len(batch)
    keyed = [r["email"] for r in out if r["email"] is not None]
    assert sorted(keyed) == sorted(set(history) | {e for e, _ in batch if e is not None})
    assert sum(1 for r in out if r["email"] is None) == (1 if any(e is None for e, _ in batch) else 0)
    active = {e for e, _ in batch}
    for r in out:
        if r["email"] in active:
            assert r["last_active"] == DAY
            assert r["created_date"] == (history.get(r["email"], (None, None))[1] or DAY)
