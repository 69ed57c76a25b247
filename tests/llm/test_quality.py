"""Quality scores on texts made up for these tests: sentences, and junk of several kinds."""

import random

import numpy as np

from activity_ledger.llm import quality

SCHEMA = "doc_id bigint, text string, x string, key string"


def sentence(rng):
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(rng.randint(6, 14))]
    return " ".join(words).capitalize() + "."


def good(rng):
    return " ".join(sentence(rng) for _ in range(rng.randint(3, 20)))


def bad(rng):
    kind = rng.randrange(3)
    if kind == 0:
        return "buy now " * rng.randint(20, 90)
    if kind == 1:
        return "".join(rng.choices("#$%&*@!0123456789 ", k=rng.randint(50, 800)))
    return "\n".join("| home | login |" for _ in range(rng.randint(5, 40)))


def scores(spark, data, trusted):
    docs = spark.createDataFrame([(i, t, "x", "k") for i, t in data], SCHEMA)
    measured = quality.measure_texts(docs)
    model = quality.train(measured, spark.createDataFrame([(i,) for i in trusted], "doc_id bigint"))
    return {r["key"]: r["score"] for r in quality.score_measured(measured, model).collect()}, model


def test_learns_from_good_and_unlabelled_texts_alone(spark):
    rng = random.Random(3)
    data = [(i, good(rng) if i % 10 < 6 else bad(rng)) for i in range(1500)]
    found, model = scores(spark, data, [i for i, _ in data if i % 10 < 2])
    unseen = [i for i, _ in data if i % 10 >= 2]
    right = np.mean([(found[i] >= 0.5) == (i % 10 < 6) for i in unseen])
    assert right > 0.95
    assert abs(model.prior - 0.6) < 0.15


def test_odd_texts_get_a_score(spark):
    rng = random.Random(4)
    data = [(i, good(rng)) for i in range(50)] + [(100, None), (101, ""), (102, "z" * 300_000), (103, "é ü"), (103, "é ü"), (None, "x")]
    found, _ = scores(spark, data, range(20))
    assert set(found) == {i for i, _ in data}
    assert all(0 <= s <= 1 for s in found.values())
    assert found[100] == found[101]


def test_without_trusted_texts_all_scores_are_equal(spark):
    found, _ = scores(spark, [(1, "a b"), (2, "#")], [])
    assert found == {1: 0.5, 2: 0.5}


def test_empty_table(spark):
    assert scores(spark, [], [1])[0] == {}
