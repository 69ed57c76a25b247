"""Spelling variants of words, grouped under their most frequent form.

Words are near each other if one letter was inserted, deleted or replaced.
They are found with grams of variable length.  The gram dictionary holds the
short letter sequences that are frequent in the vocabulary.  From each letter
of a word a gram grows until it is no longer in the dictionary, so grams are
short where a word is unusual and longer where it is not.

An edit affects the grams that reach its place and leaves the others alone,
so two near words have all of those in common.  A list of words per gram would
be long for common grams, and finding near words would mean to merge many of
them.  Instead each word bounds, for every place where it could be edited, which
grams are affected, and is listed under the place and all other grams together.
These lists are already merged, and they stay short.  Words that meet in one
are then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_ledger.llm.shingles import BASE, mix
from activity_ledger.llm.tables import keep

LETTERS = "a-zA-ZÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHORTEST_GRAM, LONGEST_GRAM = 2, 4

#: A gram is frequent if it makes up more than one in this many; the dictionary has no more entries per length.
DICTIONARY_SIZE = 1000

UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def find_words(docs: DataFrame, *, text: str = "text", shortest: int = 7) -> DataFrame:
    """Add a row per word of ``shortest`` letters or more, in a column ``word``; A to Z are lower-cased.

    Texts that are NULL or have no such word give no rows.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    others = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*others, F.explode(found).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n + 1, base)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class _Letters:
    """The letters of many words in a row, with a hash for any stretch of them."""

    def __init__(self, words: list[str]):
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        letters = mix(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * _powers(BASE, len(letters))[:-1], dtype=np.uint64)])
        self.shift = _powers(UNBASE, len(letters))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


def edit_lists(words: list[str], dictionary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lists that each word is in: word number, place of the edit, whether a letter is missing there, and list.

    ``dictionary`` has the sorted hashes of the frequent grams.
    """
    text = _Letters(words)
    # Where the grams end.  A gram that the word's end cuts short is left out, as an added letter could change it.
    start = np.arange(text.sizes.sum())
    limit = np.repeat(text.ends, text.sizes)
    ends = []
    for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
        fits = start + size <= limit
        start, limit = start[fits], limit[fits]
        grows = np.zeros(len(start), bool)
        if size < LONGEST_GRAM and len(dictionary):
            gram = text.hashes(start, start + size)
            grows = dictionary[np.minimum(np.searchsorted(dictionary, gram), len(dictionary) - 1)] == gram
        ends.append(start[~grows] + size)
        start, limit = start[grows], limit[grows]

    # A word of n letters has n + 1 places.  The grams that end before a place cover the letters up to ``covered``.
    word = np.repeat(np.arange(len(words)), text.sizes + 1)
    first = text.starts + np.arange(len(words))
    place = np.arange(len(word)) - first[word]
    covered = text.starts[word]
    last = np.concatenate(ends)
    covered[last + np.searchsorted(text.ends, last, side="left")] = last
    covered = np.maximum.accumulate(covered)

    before = text.hashes(text.starts[word], covered) + mix(place.astype(np.uint64))
    at, end = text.starts[word] + place, text.ends[word]
    missing = mix(before * BASE + text.hashes(at, end))
    inside = at < end
    replaced = mix(before[inside] * BASE + text.hashes(at[inside] + 1, end[inside]))
    return (
        np.concatenate([word, word[inside]]),
        np.concatenate([place, place[inside]]),
        np.repeat([True, False], [len(word), int(inside.sum())]),
        np.concatenate([missing, replaced]).view(np.int64),
    )


def _frequent_grams(words: DataFrame) -> np.ndarray:
    """Sorted hashes of the grams that more than one in ``DICTIONARY_SIZE`` places of the vocabulary start with."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at"))
    sizes = range(SHORTEST_GRAM, LONGEST_GRAM)
    grams = starts.select(F.explode(F.array(*[F.substring("word", F.col("at"), F.lit(size)) for size in sizes])).alias("gram"))
    often = grams.groupBy("gram").count().where(F.col("count") > letters / DICTIONARY_SIZE)
    found = [r["gram"] for r in often.select("gram").collect()]
    text = _Letters(found)
    return np.unique(text.hashes(text.starts, text.ends))


def _listed(dictionary: np.ndarray):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                word, place, missing, entry = edit_lists(batch.column("word").to_pylist(), dictionary)
                ids = batch.column("id").to_numpy()[word]
                columns = [pa.array(entry), pa.array(place.astype(np.int32)), pa.array(missing), pa.array(ids)]
                yield pa.RecordBatch.from_arrays(columns, ["list", "place", "missing", "id"])

    return listed


def _without(word: str, place: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), place), F.substring(word, place + 2, F.length(word)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words in a table (id, word, n) of distinct words.

    Returns (word, near, near_n), each pair in both directions and once.
    """
    lists = words.select("id", "word").mapInArrow(_listed(_frequent_grams(words)), "list bigint, place int, missing boolean, id bigint")
    lists = keep(lists, "spelling-lists")
    mine = lists.where("not missing").select("list", "place", F.col("id").alias("a"))
    met = mine.join(lists.withColumnRenamed("id", "b"), ["list", "place"]).where("a <> b and (missing or a < b)")
    a = words.select(F.col("id").alias("a"), F.col("word").alias("x"), F.col("n").alias("x_n"))
    b = words.select(F.col("id").alias("b"), F.col("word").alias("y"), F.col("n").alias("y_n"))
    pairs = met.join(a, "a").join(b, "b")
    place = F.col("place")
    letter = lambda word: F.substring(word, place + 1, F.lit(1))
    same = _without("x", place) == F.when(F.col("missing"), F.col("y")).otherwise(_without("y", place))
    # Of a run of equal letters any could be the extra one; the last is meant.
    pairs = pairs.where(same & (letter("x") != letter("y")))
    both = F.array(
        F.struct(F.col("x").alias("word"), F.col("y").alias("near"), F.col("y_n").alias("near_n")),
        F.struct(F.col("y").alias("word"), F.col("x").alias("near"), F.col("x_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _add_roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their end: (word, root) for each word with a form.

    Each round doubles the steps taken.  A form is more frequent than its word, so there are no circles.
    """
    links = keep(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = keep(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if longer.where("next is not null").isEmpty():
            return links
        links = longer.drop("next")


def group_variants(words: DataFrame, *, least: int = 2, times: int = 10) -> DataFrame:
    """Group the words of a column ``word`` (one row per occurrence) by spelling.

    Returns each distinct word that occurs ``least`` times or more with its
    count ``n``, the number of near words ``n_near``, and its form: the near
    word with the largest count, ``form_n``, if that is at least ``times`` its
    own.  Of near words with equal counts the first in code-point order counts.
    ``root`` is where forms lead in the end, or the word itself.

    NULL words are left out, and an empty table gives an empty result.  Words
    may be of any length and script; other columns play no part.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    counts = words.where("word is not null").groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counts = keep(counts.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = counts.drop("id").join(near, "word", "left")
    has_form = -F.col("best.order") >= F.col("n") * times
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"),
        F.when(has_form, -F.col("best.order")).alias("form_n"),
    )
    found = keep(found, "spelling-forms")
    roots = _add_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
