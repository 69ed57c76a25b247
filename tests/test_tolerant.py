import random
from collections import Counter

import pytest
from activity_ledger.operators.tolerant import tolerant_table_diff

SCHEMA = "email string, weekly double, created_date date"


def paired_one_by_one(left, right, atol, rtol):
    """Every left row in ascending order takes the lowest free right row that it can pair with."""
    free, out = sorted((r for r in right if r[1] is not None), key=lambda r: r[1]), Counter()
    for row in sorted((r for r in left if r[1] is not None), key=lambda r: r[1]):
        for other in free:
            if (other[0], other[2]) == (row[0], row[2]) and abs(row[1] - other[1]) <= atol + rtol * abs(other[1]):
                free.remove(other)
                break
        else:
            out["left_only", *row] += 1
    out.update(("right_only", *r) for r in free)
    nulls = [Counter(r for r in rows if r[1] is None) for rows in (left, right)]
    out.update({("left_only", *r): n for r, n in (nulls[0] - nulls[1]).items()})
    out.update({("right_only", *r): n for r, n in (nulls[1] - nulls[0]).items()})
    return out


def test_tolerant_diff_of_odd_values(spark):
    nan, inf = float("nan"), float("inf")
    left = spark.createDataFrame([("a", nan, None), ("a", inf, None), ("a", 1e308, None)], SCHEMA)
    right = spark.createDataFrame([("a", nan, None), ("a", -inf, None), ("a", 1e308, None)], SCHEMA)
    got = sorted(tuple(r)[::2] for r in tolerant_table_diff(left, right, "weekly").select("side", "email", "weekly").collect())
    assert got == [("left_only", inf), ("right_only", -inf)]
    assert tolerant_table_diff(left.limit(0), right.limit(0), "weekly").isEmpty()
    with pytest.raises(ValueError, match="schemas differ"):
        tolerant_table_diff(left, right.drop("email"), "weekly")
    with pytest.raises(ValueError, match="tolerances"):
        tolerant_table_diff(left, right, "weekly", rtol=1.0)
