"""Spelling variants against all pairs of words, on random words made up for these tests."""

import collections
import random

import numpy as np
from conftest import rows
from pyspark.sql import functions as F

from activity_ledger.llm import spelling


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, least=2, times=10):
    counts = {w: n for w, n in collections.Counter(w for w in words if w is not None).items() if n >= least}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    forms = {w: x for w, x in best.items() if counts[x] >= times * counts[w]}
    result = []
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        result.append((w, n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root))
    return sorted(result, key=lambda t: tuple((x is not None, x) for x in t))


def test_variants_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(150)] + ["", "a" * 3000, "a" * 2999, "語彙", "語"]
    words = [w for w in base for _ in range(rng.choice([1, 2, 3, 30, 400]))] + [None, None]
    df = spark.createDataFrame([(w, 1, "x", 0) for w in words], "word string, n int, list string, id int")
    found = spelling.group_variants(df).select("word", "n", "n_near", "form", "form_n", "root")
    assert rows(found) == expected(words)


def test_forms_are_followed_to_the_end(spark):
    words = ["planet"] * 2000 + ["plamet"] * 150 + ["plomet"] * 12 + ["plomit"]
    found = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string"), least=1)
    assert {r["word"]: r["root"] for r in found.collect()} == dict.fromkeys(words, "planet")


def test_near_words_share_a_list_for_any_dictionary():
    words = ["banana", "bananas", "banna", "bandana", "cabana"]
    for grams in ([], ["an", "na", "ana"], ["ba", "an", "ban", "nan"]):
        text = spelling._Letters(grams)
        known = np.unique(text.hashes(text.starts, text.ends)) if grams else np.array([], np.uint64)
        lists = collections.defaultdict(set)
        for word, _, _, entry in zip(*spelling.edit_lists(words, known), strict=True):
            lists[entry].add(words[word])
        for a in words:
            for b in words:
                assert not one_edit_apart(a, b) or any({a, b} <= met for met in lists.values())


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Élan VITAL-forces x", "ÉCOLESX1abcdefg", "", None, "w" * 100_000]
    df = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    got = spelling.find_words(df, shortest=6).select("word").collect()
    assert sorted(r[0] for r in got) == sorted(["forces", "Écolesx", "abcdefg", "w" * 100_000])


def test_no_words(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling.group_variants(none).collect() == []
    assert spelling.group_variants(none.select(F.lit("x").alias("other"), "word")).columns[0] == "word"
