"""Benchmark questions that leaked into documents, also with new values.

Texts become templates: numbers, names and units are replaced by typed
placeholders.  A question and a copy of it with other numbers and names then
have the same template, and hash-joining their word windows finds the copy.

A template alone would also match text that only shares a sentence pattern.
So a question's slots are checked: wherever it repeats a value, the copy must
repeat one too, and different values must stay different.  A document may hold
the question several times and with words added in between; one consistent copy
is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_ledger.llm.ngrams import add_rolling_hashes
from activity_ledger.llm.tables import keep

# Words and numbers are what stands between these characters.
BETWEEN_WORDS = r"[\x00\x04-\x2F\x3A-\x40\x5B-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F]+"

UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb ml l gal s sec min h hr hrs hour hours day days week weeks month months "
    "year years meter meters metre metres kilometer kilometers kilometre kilometres mile miles gram grams kilogram "
    "kilograms liter liters litre litres dollar dollars euro euros pound pounds cent cents percent degrees"
).split()

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"

# Each pattern begins with the character it is about and looks back from there, which scans long texts fastest.
DIGIT_SEPARATOR = r"[.,](?<=\d.)(?=\d)"
NUMBER_WITH_UNIT = rf"(\d) ?(?:{'|'.join(UNITS)})\b"
CAPITALISED_WITHIN_SENTENCE = r"\p{Lu}(?<=[\p{L}\d,;] .)[\p{L}\p{M}]*"

#: Words that open sentences without being names, besides the benchmark's own most frequent words.
FIRST_WORDS = (
    "a after all an and are as at because before both but by can do does each every find for from given he her his how "
    "however if in is it its let my of on one our she since so some suppose that the their then there these they this "
    "those to we what when where which while who why with you your"
).split()
COMMON_WORDS = 2000

#: Benchmarks of up to this many windows are sent to every executor (16 bytes a window); larger ones are shuffled.
BROADCAST_WINDOWS = 4_000_000


def _even(text: Column) -> Column:
    """The text with each number as one run of digits, and units as placeholders."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), DIGIT_SEPARATOR, "")
    return F.regexp_replace(plain, NUMBER_WITH_UNIT, f"$1 {UNIT}")


def values(text: Column) -> Column:
    """The words and numbers of a text as written, one for each entry of ``template``."""
    return F.split(_even(text), BETWEEN_WORDS)


def common_words(texts: DataFrame, text: str) -> list[str]:
    """Frequent words that are written in lower case more often than as a name."""
    plain = texts.select(_even(F.col(text)).alias("text"))
    small = plain.select(F.explode(F.split("text", BETWEEN_WORDS)).alias("word"), F.lit(1).alias("n"))
    names = F.regexp_extract_all("text", F.lit(CAPITALISED_WITHIN_SENTENCE), F.lit(0))
    large = plain.select(F.explode(names).alias("word")).select(F.lower("word").alias("word"), F.lit(-1).alias("n"))
    counted = small.where(F.col("word").rlike(r"^\p{Ll}+$")).unionByName(large).groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counted.where("n > 0").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    return sorted({*FIRST_WORDS, *(r["word"] for r in frequent)})


def template(text: Column, common: list[str]) -> Column:
    """The words of a text in lower case, with placeholders for numbers, names and units.

    A name is a capitalised word within a sentence, or one at its beginning
    that is not in ``common``; a unit follows a number.
    """
    unnamed = F.regexp_replace(_even(text), CAPITALISED_WITHIN_SENTENCE, NAME)
    words = F.split(F.regexp_replace(unnamed, r"\d+", NUMBER), BETWEEN_WORDS)
    capital = lambda w: F.substring(w, 1, 1) != F.lower(F.substring(w, 1, 1))
    return F.transform(words, lambda w: F.when(capital(w) & ~F.lower(w).isin(common), NAME).otherwise(F.lower(w)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 5,
    coverage: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns (doc, item, text_hash, coverage): the document's key, the item's
    key, the hash of the document's text, and the share of the item's template
    windows found in the document, which is ``coverage`` or more.

    Items of fewer than ``window`` words, NULL texts and empty texts take part
    in no pair.  Repeated rows of either table give one pair.
    """
    common = common_words(benchmark, item_text)
    identity = [F.col(key).alias("doc"), F.xxhash64(F.col(text)).alias("text_hash")]
    trimmed = F.regexp_replace(F.col(item_text), f"^{BETWEEN_WORDS}|{BETWEEN_WORDS}$", "")
    items = benchmark.select(
        F.col(item_key).alias("item"),
        F.xxhash64(F.col(item_text)).alias("version"),
        values(trimmed).alias("values"),
        template(trimmed, common).alias("template"),
    ).dropDuplicates(["item", "version"])
    items = keep(add_rolling_hashes(items, "template", window, "hashes").where(F.size("hashes") > 0), "benchmark-items")
    grams = items.select(
        "item", "version", F.size("hashes").alias("windows"), F.posexplode("hashes").alias("place", "hash")
    )
    places = grams.groupBy("hash").agg(F.collect_list(F.struct("item", "version", "windows", "place")).alias("places"))
    if grams.count() <= BROADCAST_WINDOWS:
        places = F.broadcast(places)

    # The outer form keeps Spark from splitting every text a second time to drop texts without windows.
    windows = add_rolling_hashes(docs.select(*identity, template(F.col(text), common).alias("words")), "words", window, "hashes")
    windows = windows.select("doc", "text_hash", F.explode_outer("hashes").alias("hash"))
    pair = ["doc", "text_hash", "item", "version", "windows"]
    found = (
        windows.join(places, "hash")
        .select("doc", "text_hash", F.inline("places"))
        .select(*pair, "place")
        .distinct()
        .groupBy(*pair)
        .agg((F.count("*") / F.col("windows")).alias("coverage"))
        .where(F.col("coverage") >= coverage)
    )
    found = keep(found, "benchmark-matches")
    texts = docs.select(identity[1], F.col(text).alias("text")).join(found.select("text_hash").distinct(), "text_hash", "left_semi")
    texts = texts.dropDuplicates(["text_hash"]).select(
        "text_hash", values(F.col("text")).alias("values"), template(F.col("text"), common).alias("template")
    )
    texts = add_rolling_hashes(texts, "template", window, "hashes")
    copies = _consistent_copies(found.select("text_hash", "version").distinct(), texts, items, window, coverage)
    kept = found.join(copies, ["text_hash", "version"], "left_semi")
    return kept.groupBy("doc", "text_hash", "item").agg(F.max("coverage").alias("coverage"))


def _consistent_copies(pairs: DataFrame, texts: DataFrame, items: DataFrame, window: int, coverage: float) -> DataFrame:
    """The pairs of a text and an item of which some copy fills the item's slots one to one.

    Each offset at which a window matches is tried as the place of a copy.  The
    copy consists of each window's match nearest to it, at most about twice the
    item's length away, so that words may be added or left out in between.
    """
    said = lambda h, i: F.struct(h.alias("hash"), F.slice("values", i + 1, window).alias("said"))
    slots = lambda i: F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(window - 1)),
            lambda k: F.struct(
                k.alias("nth"), (i + k).alias("slot"), F.get("template", i + k).alias("type"), F.get("values", i + k).alias("value")
            ),
        ),
        lambda s: s["type"].isin(NUMBER, NAME),
    )
    asked = lambda h, i: F.struct(h.alias("hash"), slots(i).alias("slots"))
    in_text = texts.select("text_hash", F.posexplode(F.transform("hashes", said)).alias("at", "w")).select("text_hash", "at", "w.*")
    in_item = items.dropDuplicates(["version"]).select(
        "version", F.size("hashes").alias("windows"), F.posexplode(F.transform("hashes", asked)).alias("place", "w")
    )
    matches = pairs.join(in_item.select("version", "windows", "place", "w.*"), "version").join(in_text, ["text_hash", "hash"])
    matches = matches.withColumn("offset", F.col("at") - F.col("place"))
    matches = keep(matches.withColumn("cell", F.floor(F.col("offset") / (2 * F.col("windows")))), "benchmark-windows")

    copy = ["text_hash", "version", "anchor"]
    around = F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])).alias("cell")
    anchors = matches.select("text_hash", "version", F.col("offset").alias("anchor"), "cell").distinct().select(*copy, around)
    away = F.struct(F.abs(F.col("offset") - F.col("anchor")).alias("away"), "offset")
    near = matches.join(anchors, ["text_hash", "version", "cell"]).groupBy(*copy, "windows", "place")
    near = near.agg(F.min_by(F.struct("said", "slots"), away).alias("w"), F.min(away).alias("away"))
    near = keep(near.select(*copy, "windows", "away", "w.*"), "benchmark-copies")
    whole = near.groupBy(*copy, "windows").agg(F.count("*").alias("found")).where(F.col("found") / F.col("windows") >= coverage)

    filled = near.select(*copy, "away", "said", F.explode("slots").alias("s"))
    link = F.struct(F.col("s.value").alias("value"), F.get("said", F.col("s.nth")).alias("other"))
    filled = filled.groupBy(*copy, "s.slot").agg(F.min_by(link, "away").alias("link"))
    broken = (
        filled.groupBy(*copy)
        .agg(
            F.count_distinct("link.value").alias("values"),
            F.count_distinct("link.other").alias("others"),
            F.count_distinct("link").alias("links"),
        )
        .where("links > values or links > others")
    )
    return whole.join(broken, copy, "left_anti").select("text_hash", "version").distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, as they came in."""
    leaks = find_leaks(docs, benchmark, key=key, text=text).select("doc", "text_hash").distinct()
    leaks = keep(leaks, "benchmark-leaks")
    if leaks.count() <= BROADCAST_WINDOWS:
        leaks = F.broadcast(leaks)
    packed = docs.select(F.struct("*").alias("row"))
    same = packed[f"row.{key}"].eqNullSafe(leaks["doc"]) & (F.xxhash64(packed[f"row.{text}"]) == leaks["text_hash"])
    return packed.join(leaks, same, "left_anti").select("row.*")
