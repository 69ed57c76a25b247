"""The whole pipeline over a small folder of tables made up for this test."""

import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from activity_ledger.workspace import new_work_dir


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


def test_stages_take_effect_one_after_the_other(spark):
    folder = new_work_dir(spark, "corpus-test")
    item = prose(7777, 30)
    texts = {i: prose(i, 120) for i in range(300)}
    toxic = set(range(0, 300, 6))
    for i in toxic:
        words = texts[i].split()
        texts[i] = " ".join([*words[:40], "zorkish", *words[40:80], "zorkish", *words[80:]])
    near = texts[1].split()
    texts |= {400: texts[1], 401: " ".join([*near[:-1], "changed"]), 402: f"{prose(402, 40)} {item} {prose(403, 40)}", 403: None, 404: ""}
    docs = [(i, t, "en", ["web", "books", None][i % 3], len(t or "")) for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars int"),
        "labels": ([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "reading"]
    readings = Counter(r.doc_id for r in mix.collect())
    assert not toxic & set(readings)
    assert len({1, 400, 401} & set(readings)) <= 1
    assert 402 not in readings
    assert max(readings.values()) <= 3
    assert mix.groupBy("doc_id", "reading").count().where("count > 1").isEmpty()

    without_mix = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        without_mix = stage(spark, without_mix, folder)
    left = {r.doc_id for r in without_mix.select(F.col("doc_id")).collect()}
    assert left >= set(range(300)) - toxic - {1}
    assert len(left & {1, 400, 401}) == 1 and len(left & {403, 404}) == 1 and 402 not in left
