"""Near-duplicate documents by weighted MinHash with darts.

Each shingle of a text owns a region whose width is its weight.  Darts fall on
the regions at random times given by hashes, so that texts which share a
shingle also share its darts.  A dart belongs to one coordinate of the
signature, and each coordinate keeps its earliest dart.  Two signatures then
agree in a coordinate with the probability of the texts' weighted Jaccard
similarity.  A text with much weight needs only the first moments of the
throw, so a signature costs about the same for any length of text.

Signatures are cut into bands, and texts with an equal band are candidates.
Within a bucket all texts are compared with one pivot, the text that meets the
most others in its buckets, such as the original of many variants.  That leaves
pairs of texts of which one at least is not similar to the pivot.  Such a pair
can only be similar if both differ from the pivot in the same way: without a
common difference they would be at least as far apart as each is from the
pivot.  So texts are listed by their differences, and those that have enough in
common are compared.  The work grows with the texts and their differences, not
with the pairs in a bucket, and no link is lost.  Comparisons are exact, on the
full sets of shingles.  Linked texts and their copies form classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_ledger.llm.components import components
from activity_ledger.llm.shingles import chunks, mix, shingles
from activity_ledger.llm.tables import keep

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6  # a pair with similarity 0.8 shares a band with probability 0.998

#: Tables of up to this many keys (16 to 48 bytes each) are sent to every executor; larger ones are shuffled.
BROADCAST_KEYS = 1_000_000

# Times are cut into cells that begin at 0, 1/4, 1/2, 1, 2, 3, ... and are counted in units of 2**-48.
UNIT_BITS = 48
SHORT_CELLS = [(0, 2), (2, 2), (1, 1)]  # start 2**-a (0 for the first), length 2**-b
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _poisson_table(mean: float) -> np.ndarray:
    """Cumulative chances of 0, 1, 2, ... darts as 64-bit integers."""
    chance, total, table = math.exp(-mean), 0.0, []
    for n in range(1, 20):
        total += chance
        table.append(min(int(total * 2**64), 2**64 - 1))
        chance *= mean / n
    return np.array(table, np.uint64)


TABLES = {bits: _poisson_table(2.0**-bits) for bits in range(5)}


def _throw(columns: np.ndarray, cell: np.ndarray, bits: int, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts on columns of width 1 in one cell each: column number, time, and dart hash."""
    seed = mix(columns ^ mix(cell.astype(np.uint64) + np.uint64(1)))
    count = np.searchsorted(TABLES[bits], seed, side="right")
    owner = np.repeat(np.arange(len(columns)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    dart = mix(seed[owner] + (nth + 1).astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
    return owner, start[owner] + (dart >> np.uint64(64 - UNIT_BITS + bits)), mix(dart)


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures of weighted sets, one row of ``size`` dart times per text.

    ``text``, ``element`` and ``weight`` list the sets' elements.  Texts
    without elements keep ``NEVER`` in all coordinates.
    """
    result = np.full((texts, size), NEVER)
    total = np.bincount(text, weight, minlength=texts)
    darts = np.full(texts, size * math.log(size) + 2 * size)
    width = np.ceil(weight).astype(np.int64)
    row = np.repeat(np.arange(len(text)), width)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(width) - width, width)
    column = mix(element[row] + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    covered, text = np.minimum(weight[row] - nth, 1.0), text[row]
    missing = total > 0
    while missing.any():
        until = np.where(missing, darts / np.maximum(total, 1e-300), 0.0)
        thrown = []
        for i, (a, b) in enumerate(SHORT_CELLS):
            begin = 2.0**-a if i else 0.0
            on = np.flatnonzero(until[text] > begin)
            start = np.full(len(on), int(begin * 2**UNIT_BITS), np.uint64)
            thrown.append((on, *_throw(column[on], np.full(len(on), i), b, start)))
        later = np.maximum(np.ceil(until[text]) - 1, 0).astype(np.int64)
        on = np.repeat(np.arange(len(text)), later)
        second = np.arange(len(on)) - np.repeat(np.cumsum(later) - later, later) + 1
        start = second.astype(np.uint64) << np.uint64(UNIT_BITS)
        thrown.append((on, *_throw(column[on], second + len(SHORT_CELLS), 0, start)))
        for on, owner, time, dart in thrown:
            hit = on[owner]
            inside = (mix(dart + np.uint64(1)) >> np.uint64(11)) * 2.0**-53 < covered[hit]
            place = text[hit] * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(result.reshape(-1), place[inside], time[inside])
        missing = (total > 0) & (result == NEVER).any(1)
        darts *= 2
    return result


def _band_keys(times: np.ndarray) -> np.ndarray:
    """One hash per band of a signature, different for equal content in different bands."""
    banded = times.reshape(len(times), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(times), BANDS))
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9FB21C651E98DF25) + banded[:, :, i])
    return key.view(np.int64)


def _signed(counted: bool):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, end in chunks(texts):
                part = batch.slice(start, end - start)
                of, element, count = shingles(part.column("text").to_pylist(), SHINGLE_WORDS)
                weight = count.astype(float) if counted else np.ones(len(count))
                keys = _band_keys(signatures(of, element, weight, end - start, BANDS * ROWS))
                some = np.bincount(of, minlength=end - start) > 0
                bands = [k if s else None for k, s in zip(keys, some, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("digest"), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "digest", "bands"],
                )

    return signed


def _shingle_sets(counted: bool):
    """The shingles of each text as sorted 8-byte hashes; with ``counted``, each repetition has a hash of its own."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column("text")):
                part = batch.slice(start, end - start)
                of, element, count = shingles(part.column("text").to_pylist(), SHINGLE_WORDS)
                if counted:
                    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    of, element = np.repeat(of, count), mix(np.repeat(element, count) + (nth << 48).astype(np.uint64))
                cuts = np.searchsorted(of, np.arange(end - start + 1))
                found = [np.sort(element[a:b]).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])

    return sets


def differences(pivot: bytes, other: bytes) -> np.ndarray:
    """Shingles in one set only."""
    x, y = np.frombuffer(pivot, np.uint64), np.frombuffer(other, np.uint64)
    if not len(x):
        return y
    place = np.minimum(np.searchsorted(x, y), len(x) - 1)
    both = x[place] == y
    lacking = np.ones(len(x), bool)
    lacking[place[both]] = False
    return np.concatenate([y[~both], x[lacking]])


def _may_differ(similar: float) -> float:
    """Share of the sum of two sets' sizes that they may differ in and still be similar."""
    return (1 - similar) / (1 + similar)


def _compared(similar: float):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                apart = differences(x.as_py(), y.as_py())
                total, size = (len(x.as_buffer()) + len(y.as_buffer())) // 8, len(y.as_buffer()) // 8
                alike = (total - len(apart)) / max(total + len(apart), 1) >= similar
                rows.append({"alike": alike, "size": size, "apart": len(apart), "items": apart.view(np.int64)})
            found = pa.RecordBatch.from_pylist(rows, COMPARED)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *found.columns], ["a", "b", *COMPARED.names])

    return compared


COMPARED = pa.schema([("alike", pa.bool_()), ("size", pa.int64()), ("apart", pa.int64()), ("items", pa.list_(pa.int64()))])


def _sized(df: DataFrame) -> DataFrame:
    """Broadcast a table of keys if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_KEYS else df


def _compare(pairs: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """Compare the shingles of each pair (a, b): whether they are alike, and how b differs from a."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = sets.join(_sized(wanted), "node", "left_semi")
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y")
    schema = "a bigint, b bigint, alike boolean, size bigint, apart bigint, items array<bigint>"
    return keep(both.mapInArrow(_compared(similar), schema), "minhash-compared")


def _sharing_differences(compared: DataFrame, classes: DataFrame, similar: float) -> DataFrame:
    """Pairs of texts that differ from one pivot in the same way, as far as they could be similar.

    Two similar texts have at least (apart + apart' - may differ) / 2 of their
    differences in common.  With each text's rare differences listed first, the
    rarest common one is then early in both lists.  That rules out pairs that
    only share what many texts do, such as not having the pivot's own changes.
    """
    of_class = classes.select(F.col("node").alias("b"), "component")
    members = compared.join(of_class, "b", "left").withColumn("class", F.coalesce("component", "b"))
    mixed = members.groupBy("a").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    listed = members.join(mixed, "a", "left_semi").select("a", "b", "class", "size", "apart", F.explode("items").alias("item"))
    listed = keep(listed, "minhash-differences")

    # Of two texts of different classes one at least is not in the most frequent class of an item's list.
    tallies = listed.groupBy("a", "item", "class").agg(F.count("*").alias("texts"))
    heads = tallies.groupBy("a", "item").agg(
        F.max(F.struct("texts", "class")).alias("most"), F.count("*").alias("classes"), F.sum("texts").alias("texts")
    )
    nth = F.row_number().over(Window.partitionBy("a", "b").orderBy("texts", "item"))
    # A partner of a text is at most 1 / similar times as large, which bounds how far down the list the first can be.
    furthest = F.floor(F.lit(_may_differ(similar) * (1 + 1 / similar)) * F.col("size") + 1e-6) + 1
    ranked = listed.join(heads, ["a", "item"]).withColumn("nth", nth).where((F.col("nth") <= furthest) & (F.col("classes") > 1))
    shared = keep(ranked, "minhash-shared-differences")
    few = shared.where(F.col("class") != F.col("most.class"))
    may_differ = F.lit(_may_differ(similar)) * (F.col("x.size") + F.col("y.size"))
    common = F.ceil((F.col("x.apart") + F.col("y.apart") - may_differ) / 2 - 1e-6)
    early = [F.col(f"{side}.nth") <= F.col(f"{side}.apart") - common + 1 for side in ("x", "y")]
    near = F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * similar - 1e-6
    same_item = (F.col("x.a") == F.col("y.a")) & (F.col("x.item") == F.col("y.item"))
    met = few.alias("x").join(shared.alias("y"), same_item & (F.col("x.class") != F.col("y.class")) & near & early[0] & early[1])
    return met.select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct()


def _linked(members: DataFrame, sets: DataFrame, similar: float) -> DataFrame:
    """Map nodes to the smallest node that links within buckets lead to, as ``components`` does.

    ``members`` has a row per bucket and node.
    """
    first = F.min(F.struct((-F.col("degree")).alias("order"), "node")).alias("first")
    pivots = members.groupBy("bucket").agg(first).select("bucket", F.col("first.node").alias("a"))
    pairs = members.join(pivots, "bucket").select("a", F.col("node").alias("b")).where("a <> b").distinct()
    compared = _compare(keep(pairs, "minhash-pairs"), sets, similar)
    links = compared.where("alike").select("a", "b")
    classes = components(links)
    others = keep(_sharing_differences(compared, classes, similar), "minhash-pairs")
    more = _compare(others, sets, similar).where("alike").select("a", "b")
    if more.isEmpty():
        return classes
    return components(classes.toDF("a", "b").unionByName(more))


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", similar: float = SIMILARITY, counted: bool = False
) -> DataFrame:
    """Sort documents into classes of near-duplicates.

    Returns per input row (id, digest, class_id, class_size, kept): ``digest``
    is the MD5 of the text, ``class_id`` the smallest id in the class, and
    ``kept`` marks one row of each class, which has that id.

    Two texts are linked if their sets of five-word shingles have a Jaccard
    similarity of ``similar`` or more; with ``counted``, repeated shingles
    weigh by their number.  Case and punctuation do not matter.  Equal texts
    are always in one class, NULL counts as empty, and a text without words is
    linked to equal texts only.  Rows without an id are never preferred.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(
        F.col(key).cast("long").alias("id"), F.md5(value.cast("binary")).alias("digest"), F.lower(value).cast("binary").alias("text")
    )
    rows = keep(plain.mapInArrow(_signed(counted), "id bigint, digest string, bands array<bigint>"), "minhash-signatures")
    nodes = rows.groupBy("digest").agg(F.first("bands").alias("bands"))
    nodes = keep(nodes.select(F.monotonically_increasing_id().alias("node"), "digest", "bands"), "minhash-nodes")

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = keep(buckets.join(shared, "bucket"), "minhash-buckets")
    degrees = met.groupBy("node").agg(F.sum("members").alias("degree"))
    members = met.join(degrees, "node").select("bucket", "node", "degree")

    wanted = degrees.select("node").join(nodes.select("node", "digest"), "node")
    texts = plain.join(_sized(wanted), "digest").select("node", "text")
    sets = texts.mapInArrow(_shingle_sets(counted), "node bigint, shingles binary").dropDuplicates(["node"])
    linked = _linked(keep(members, "minhash-members"), keep(sets, "minhash-shingles"), similar)

    classes = nodes.select("node", "digest").join(linked, "node", "left")
    classes = classes.select("digest", F.coalesce("component", "node").alias("class"))
    members = rows.select("id", "digest").join(classes, "digest")
    members = keep(members.select("id", "digest", "class", F.monotonically_increasing_id().alias("row")), "minhash-classes")
    heads = members.groupBy("class").agg(
        F.min("id").alias("class_id"),
        F.count("*").alias("class_size"),
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("head"),
    )
    return members.join(heads, "class").select(
        "id", "digest", "class_id", "class_size", (F.col("row") == F.col("head.row")).alias("kept")
    )


def one_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: one row of each class, as it came in."""
    found = keep(near_duplicates(docs, key=key, text=text), "minhash-decisions")
    digest = F.md5(F.coalesce(F.col(f"doc.{text}"), F.lit("")).cast("binary"))
    packed = docs.select(F.struct("*").alias("doc")).select("doc", F.col(f"doc.{key}").cast("long").alias("id"), digest.alias("digest"))
    dropped = found.groupBy("id", "digest").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("rows > 1 or not kept")
    repeated = dropped.where("kept")
    left = packed.alias("p").join(
        _sized(dropped).alias("d"), F.expr("p.digest = d.digest and p.id <=> d.id"), "left"
    )
    kept = left.where("d.digest is null").select("doc.*")
    if repeated.isEmpty():
        return kept
    # Rows that repeat with the same id and text are alike in all that decides, so any one of them stays.
    again = left.where("d.kept").select("doc", "p.id", "p.digest")
    nth = F.row_number().over(Window.partitionBy("id", "digest").orderBy("id"))
    return kept.unionByName(again.withColumn("nth", nth).where("nth = 1").select("doc.*"))
