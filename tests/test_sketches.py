import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from activity_ledger.operators import sketches


def skewed_feed(spark, n=60000, seed=1):
    """A feed where one key holds a third of the rows and a few others about 1%."""
    rng = random.Random(seed)
    heavy = {"hot": 0.33, "shared1": 0.0125, "shared2": 0.0105, "edge": 0.0092}
    data = []
    for i in range(n):
        r = rng.random()
        acc, key = 0.0, None
        for k, p in heavy.items():
            acc += p
            if r < acc:
                key = k
                break
        if key is None:
            key = None if r > 0.99 else f"user{rng.randint(0, 20000)}"
        data.append((key, dt.date(2024, 3, 1 + i % 3)))
    return data, spark.createDataFrame(data, "email string, batch_date date").repartition(6)


def test_heavy_hitters_bounds(spark):
    data, df = skewed_feed(spark)
    n = len(data)
    exact = Counter(e for e, _ in data if e is not None)
    got = {r["email"]: r["est_views"] for r in sketches.heavy_hitters(df, "email", (), 0.01, 0.0005).collect()}
    for e, c in exact.items():
        if c >= 0.01 * n:
            assert e in got
    for e, est in got.items():
        assert exact[e] >= 0.0095 * n - 1e-9
        assert exact[e] - 0.0005 * n <= est <= exact[e]


def test_heavy_hitters_per_group(spark):
    data, df = skewed_feed(spark, n=30000, seed=2)
    got = sketches.heavy_hitters(df, "email", ("batch_date",), 0.02, 0.001).collect()
    per_day = Counter(d for _, d in data)
    exact = Counter((d, e) for e, d in data if e is not None)
    found = {(r["batch_date"], r["email"]): r["est_views"] for r in got}
    for (d, e), c in exact.items():
        if c >= 0.02 * per_day[d]:
            assert (d, e) in found
    for (d, e), est in found.items():
        assert exact[(d, e)] - 0.001 * per_day[d] <= est <= exact[(d, e)]
        assert exact[(d, e)] >= 0.019 * per_day[d] - 1e-9


def test_approx_distinct_and_quantiles(spark):
    data, df = skewed_feed(spark, n=20000, seed=3)
    exact = len({e for e, _ in data if e is not None})
    est = sketches.approx_distinct_by(df, "email", [], rsd=0.005).first()["est"]
    assert abs(est - exact) <= 0.02 * exact
    values = spark.range(0, 10001).select((F.col("id") % 997).alias("v"))
    got = {r["q"]: r["value"] for r in sketches.approx_quantiles(values, "v", [0.5, 0.9]).collect()}
    ordered = sorted(i % 997 for i in range(10001))
    for q, v in got.items():
        ranks = [i for i, x in enumerate(ordered) if x == v]
        assert ranks and min(abs(r - q * len(ordered)) for r in ranks) <= 0.005 * len(ordered)
