"""Passages that repeat across documents, removed byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Equal strings must meet in one task without
moving every suffix of the corpus, which takes three steps:

1. Each string is assigned to an anchor, the 20-byte piece within it with the
   smallest hash.  Equal strings have equal anchors, and neighbouring strings
   mostly share one, so a text becomes a row of short segments.  Only 96 bits
   of each segment travel: 24 of its anchor's hash, and 72 from two separate
   hashes of all its bytes.  With 10^13 segments, two different ones would
   share them with a chance below 1 in 1,000.
2. A segment whose hashes occur in an earlier document repeats as a whole.
   Where one anchor has different segments, at the ends of a shared passage,
   the first of each kind sends its bytes.
3. A suffix array of these bytes brings equal strings together exactly
   (``suffix_arrays``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_ledger.llm.shingles import CHUNK_BYTES, chunks, mix
from activity_ledger.llm.suffix_arrays import string_groups
from activity_ledger.llm.tables import keep

LENGTH = 50
ANCHOR = 20
SPAN = LENGTH - ANCHOR + 1
LAST_ID = (1 << 63) - 1
STEP = np.uint64(0x9E3779B97F4A7C15)
U = np.uint64
MESSAGES_AT_ONCE = 1 << 22

SEGMENTS = "shard int, docs binary, keys binary, checks binary"
MESSAGES = "bucket int, names binary, checks binary"
PASSAGES = "id bigint, text_hash bigint, tag bigint, starts array<int>, strings int, bytes binary"
REPEATS = "id bigint, text_hash bigint, starts array<int>, strings int"
PACKED = "doc_id bigint, id bigint, text_hash bigint, n_bytes int, packed binary"


def _content(data: bytes, first: np.ndarray, end: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two separate 64-bit hashes of each piece of 50 to 80 bytes, read as words of eight that may overlap."""
    words = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    one, two = mix(seed), seed
    for at in [*(first + i for i in range(0, 48, 8)), *(end - i for i in range(32, 0, -8))]:
        word = words[at]
        one = mix(one ^ word)
        two = (two + word) * STEP
        two ^= two >> U(32)
    return one, mix(two)


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Cut the strings of some texts into segments with one anchor each.

    Returns per segment the number of its text, its first string's place in
    the text, its number of strings, its anchor's hash, its key (24 bits of
    the anchor, 40 of the content), and 32 further bits of its content.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64 if i < 3 else np.uint64) for i in range(6))
    value = mix(np.arange(1, 257, dtype=np.uint64))[data]
    rolled, depth = value, 1
    while depth < ANCHOR:
        half = min(depth, ANCHOR - depth)
        rolled = rolled[:-half] * U(pow(int(STEP), half, 1 << 64)) + rolled[half:]
        depth += half
    rolled = mix(rolled)
    place = np.arange(len(rolled), dtype=np.uint64)
    lowest = (rolled >> U(32) << U(32)) | (U(0xFFFFFFFF) - place)  # of equal hashes, the last place
    depth = 1
    while depth < SPAN:
        half = min(depth, SPAN - depth)
        lowest = np.minimum(lowest[:-half], lowest[half:])
        depth += half
    anchor = (U(0xFFFFFFFF) - (lowest & U(0xFFFFFFFF))).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:n]
    fits = np.arange(n) + LENGTH <= (begins + sizes)[text]
    opens = np.ones(n, bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~fits[:-1]
    first = np.flatnonzero(opens & fits)
    closes = np.flatnonzero(np.append(opens[1:] | ~fits[1:], True) & fits)
    strings = closes - first + 1
    seed = (strings << 8 | (anchor[first] - first)).astype(np.uint64)
    content, check = _content(joined, first, closes + LENGTH, seed)
    tag = mix(rolled[anchor[first]])  # the smallest hashes share their high bits
    key = (tag >> U(40) << U(40)) | (content >> U(24))
    return text[first], first - begins[text[first]], strings, tag, key, (check >> U(32)).astype(np.uint32)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, as texts are shuffled twice."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("doc_id", "id", "text_hash")),
                pa.array([len(t) for t in texts], pa.int32()),
                pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary()),
            ],
            ["doc_id", "id", "text_hash", "n_bytes", "packed"],
        )


def _unpacked(packed: bytes, n_bytes: int) -> bytes:
    return pa.decompress(packed, n_bytes, "zstd", asbytes=True)


def _packed_ids(ids: np.ndarray) -> bytes:
    """Differences of neighbouring ids, first all their lowest bytes and so on, as the shuffle then compresses them well."""
    return np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked_ids(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _named(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """One integer for a segment of a document."""
    return mix(doc.astype(np.uint64)) ^ key


def _segment_keys(shards: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            ids = batch.column("id").to_numpy()
            for start, end in chunks(batch.column("text")):
                text, _, _, tag, key, check = segments(batch.column("text").slice(start, end - start).to_pylist())
                found.append(((tag % U(shards)).astype(np.int32), ids[start:end][text], key, check))
            if not found:
                continue
            shard, doc, key, check = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(shard, kind="stable")
            cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
            parts = np.split(order, cuts[1:]) if len(cuts) else []
            packed = [[column[p].tobytes() for p in parts] for column in (key, check)]
            columns = [[_packed_ids(doc[p]) for p in parts], *packed]
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(shard[p[0]]) for p in parts], pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                ["shard", "docs", "keys", "checks"],
            )

    return keyed


def _by_group(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of a sorted partition, one group at a time."""
    group, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row[name] != group and rows:
                yield group, rows
                rows = []
            group = row[name]
            rows.append(row)
    if rows:
        yield group, rows


def _find_repeats(buckets: int):
    """Tell documents which of their segments repeat, and which must be compared byte by byte."""

    def sent(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        bucket, name, check = map(np.concatenate, zip(*waiting, strict=True))
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        parts = np.split(order, cuts[1:]) if len(cuts) else []
        packed = [pa.array([column[p].tobytes() for p in parts], pa.binary()) for column in (name, check)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts]), *packed], ["bucket", "names", "checks"])

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for _, rows in _by_group(batches, "shard"):
            doc = np.concatenate([_unpacked_ids(r["docs"]) for r in rows])
            key = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint64)
            check = np.frombuffer(b"".join(r["checks"] for r in rows), np.uint32)
            order = np.lexsort((doc, check, key))
            doc, key, check = doc[order], key[order], check[order]
            opens = np.flatnonzero((np.diff(key, prepend=~key[:1]) != 0) | (np.diff(check, prepend=check[:1]) != 0))
            kind = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(key)))
            whole = doc > doc[opens][kind]
            # Segments of one anchor can share strings if they differ and are of several documents.
            groups = np.flatnonzero(np.diff(key >> U(40), prepend=~key[:1] >> U(40)))
            members = np.diff(groups, append=len(key))
            several = np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups) if len(doc) else groups > 0
            several &= kind[groups] < kind[groups + members - 1]
            use = np.flatnonzero(whole | np.repeat(several, members))
            # The lowest bit of the check tells whether the segment repeats as a whole.
            answer = (check[use] & ~np.uint32(1)) | whole[use].astype(np.uint32)
            waiting.append(((doc[use] % buckets).astype(np.int32), _named(doc[use], key[use]), answer))
            size += len(use)
            if size > MESSAGES_AT_ONCE:
                yield sent(waiting)
                waiting, size = [], 0
        if waiting:
            yield sent(waiting)

    return told


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated segments of each text, and the bytes of those to be compared.

    In each bucket the messages come before the texts.
    """
    bucket, asked, told, waiting, size = None, [], None, [], 0
    for batch in batches:
        columns = [batch.column(c) for c in ("bucket", "names", "checks", "id", "text_hash", "n_bytes", "packed")]
        for i in range(batch.num_rows):
            at_bucket, names, checks, doc, text_hash, n_bytes, packed = (c[i].as_py() for c in columns)
            if waiting and (at_bucket != bucket or size > CHUNK_BYTES):
                yield _told_passages(waiting, told)
                waiting, size = [], 0
            if at_bucket != bucket:
                bucket, asked, told = at_bucket, [], None
            if names is not None:
                asked.append((np.frombuffer(names, np.uint64), np.frombuffer(checks, np.uint32)))
                continue
            if asked and told is None:
                name, check = map(np.concatenate, zip(*asked, strict=True))
                order = np.argsort(name)
                told = name[order], check[order]
            if n_bytes >= LENGTH and told is not None:
                waiting.append((doc, text_hash, _unpacked(packed, n_bytes)))
                size += n_bytes
    if waiting:
        yield _told_passages(waiting, told)


def _answers(told: tuple[np.ndarray, np.ndarray], name: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which segments the sorted messages name, and which of those repeat as a whole."""
    names, checks = told
    known, whole = np.zeros(len(name), bool), np.zeros(len(name), bool)
    at, left = np.searchsorted(names, name), np.arange(len(name))
    while len(left):
        left = left[at[left] < len(names)]
        left = left[names[at[left]] == name[left]]
        found = checks[at[left]]
        same = (found | np.uint32(1)) == (check[left] | np.uint32(1))
        known[left[same]] = True
        whole[left[same]] = (found[same] & np.uint32(1)) == 1
        left = left[~same]
        at[left] += 1  # another segment with this name
    return known, whole


def _told_passages(texts: list[tuple[int, int, bytes]], told: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Look up the segments of some texts among the sorted messages.

    Repeated segments that follow one another are one passage, and equal
    segments of one text are compared once.
    """
    text, start, strings, tag, key, check = segments([t for *_, t in texts])
    name = _named(np.array([doc for doc, *_ in texts])[text], key)
    known, whole = _answers(told, name, check)
    goes_on = np.zeros(len(text), bool)
    goes_on[1:] = whole[:-1] & (text[1:] == text[:-1]) & (start[1:] == start[:-1] + strings[:-1])
    first = np.flatnonzero(whole & ~goes_on)
    count = np.add.reduceat(np.where(whole, strings, 0), first) if len(first) else first
    rows = [
        (*texts[t][:2], 0, [a], n, None)
        for t, a, n in zip(text[first].tolist(), start[first].tolist(), count.tolist(), strict=True)
    ]
    compare = np.flatnonzero(known & ~whole)
    compare = compare[np.lexsort((check[compare], key[compare], text[compare]))]
    opens = np.ones(len(compare), bool)
    for column in (text, key, check):
        opens[1:] &= np.diff(column[compare]) == 0
    opens[1:] = ~opens[1:]
    opens = np.flatnonzero(opens)
    alike, places = compare[opens], start[compare].tolist()
    ends = np.append(opens[1:], len(compare))[: len(opens)].tolist()
    facts = (text[alike].tolist(), tag[alike].view(np.int64).tolist(), strings[alike].tolist(), opens.tolist(), ends)
    for t, anchor, n, i, end in zip(*facts, strict=True):
        a = places[i]
        rows.append((*texts[t][:2], anchor, places[i:end], n, texts[t][2][a : a + n + LENGTH - 1]))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
        ["id", "text_hash", "tag", "starts", "strings", "bytes"],
    )


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of each anchor's segments that an earlier document has, too.

    Equal strings have one anchor, so sorting several anchors at once finds no
    more and no fewer of them.
    """
    waiting, size = [], 0
    for _, rows in _by_group(batches, "tag"):
        if len({r["id"] for r in rows}) > 1:
            waiting += rows
            size += sum(len(r["bytes"]) for r in rows)
        if size > 1 << 20:
            yield _repeated_strings(waiting)
            waiting, size = [], 0
    if waiting:
        yield _repeated_strings(waiting)


def _repeated_strings(rows: list[dict]) -> pa.RecordBatch:
    sizes = np.array([len(r["bytes"]) for r in rows])
    row = np.repeat(np.arange(len(rows)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = np.flatnonzero(at + LENGTH <= sizes[row])
    rank = string_groups(np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8), LENGTH)[fits]
    ids = np.array([r["id"] for r in rows], np.int64)
    earliest = np.full(int(rank.max()) + 1, LAST_ID)
    np.minimum.at(earliest, rank, ids[row[fits]])
    hit = fits[ids[row[fits]] > earliest[rank]]
    of, at = row[hit], at[hit]
    # Strings that follow one another are one entry.
    opens = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    count = np.diff(opens, append=len(hit))
    found = [rows[i] for i in of[opens]]
    starts = [[s + a for s in r["starts"]] for r, a in zip(found, at[opens].tolist(), strict=True)]
    return pa.RecordBatch.from_pydict(
        {
            "id": pa.array([r["id"] for r in found], pa.int64()),
            "text_hash": pa.array([r["text_hash"] for r in found], pa.int64()),
            "starts": pa.array(starts, pa.list_(pa.int32())),
            "strings": pa.array(count.astype(np.int32)),
        }
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes that repeated strings cover."""
    for batch in batches:
        rows = []
        for packed, n_bytes, repeats in zip(*(batch.column(c) for c in ("packed", "n_bytes", "repeats")), strict=True):
            data = np.frombuffer(_unpacked(packed.as_py(), n_bytes.as_py()), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            for repeat in repeats.as_py() or ():
                first = np.array(repeat["starts"], np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + repeat["strings"] + LENGTH - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            left = data[~gone].tobytes()
            runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            rows.append((len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest(), left))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove passages that a document with a smaller id has, too.

    Returns per input row: doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes), kept_sha256 and kept (the bytes that stay, which need not be whole
    characters).  Strings are judged on the input, not on what is left.

    NULL and empty texts stay as they are, and so do texts shorter than the
    string length.  Rows without an id count as later than all others, and
    rows with one id do not remove anything from each other.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    own_id = F.col(key).cast("long")
    texts = docs.select(
        own_id.alias("doc_id"), F.coalesce(own_id, F.lit(LAST_ID)).alias("id"), F.xxhash64(value).alias("text_hash"), value.cast("binary").alias("text")
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = buckets = 4 * parts
    keys = texts.select("id", "text").mapInArrow(_segment_keys(shards), SEGMENTS)
    told = keys.repartition(parts, "shard").sortWithinPartitions("shard").mapInArrow(_find_repeats(buckets), MESSAGES)

    packed = texts.mapInArrow(_pack, PACKED)
    bucket = F.pmod("id", F.lit(buckets)).cast("int").alias("bucket")
    nothing = [F.lit(None).cast("binary").alias(c) for c in ("names", "checks")]
    readers = packed.select(bucket, *nothing, "id", "text_hash", "n_bytes", "packed")
    met = told.unionByName(readers, allowMissingColumns=True).repartition(parts, "bucket")
    met = met.sortWithinPartitions("bucket", F.col("names").isNull())
    passages = keep(met.mapInArrow(_passages, PASSAGES), "repeated-segments")

    compared = passages.where("bytes is not null").repartition(parts, "tag").sortWithinPartitions("tag")
    repeats = passages.where("bytes is null").select("id", "text_hash", "starts", "strings")
    repeats = repeats.unionByName(compared.mapInArrow(_compare_strings, REPEATS))
    by_text = repeats.groupBy("id", "text_hash").agg(F.collect_list(F.struct("starts", "strings")).alias("repeats"))
    found = packed.join(by_text, ["id", "text_hash"], "left").select("doc_id", "n_bytes", "packed", "repeats")
    return found.mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
