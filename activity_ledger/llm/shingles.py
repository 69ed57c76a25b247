"""Word shingles of many texts at once, hashed with numpy.

Texts are lower-case UTF-8.  A word is a run of ASCII letters, digits,
underscores and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 16

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), 0x5F, *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (splitmix64's finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut a column of texts into slices of about ``CHUNK_BYTES``; a longer text is a slice of its own."""
    sizes = np.array([len(t.as_buffer()) for t in texts], np.int64)
    start, size = 0, 0
    for i, n in enumerate(sizes):
        if i > start and (size + n > CHUNK_BYTES or i - start == CHUNK_TEXTS):
            yield start, i
            start, size = i, 0
        size += int(n)
    if len(sizes):
        yield start, len(sizes)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of the text it is in."""
    joined = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = IN_WORD[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    longest = int((ends - starts).max(initial=0))
    hashes = np.zeros(len(starts), np.uint64)
    open_words = np.arange(len(starts))
    for i in range(longest):  # a few steps cover nearly all words
        if i:
            open_words = open_words[starts[open_words] + i < ends[open_words]]
        if len(open_words) < 64 and longest - i > 64:
            for w in open_words:  # what is left are a few very long words
                rest = joined[starts[w] + i : ends[w]].tobytes()
                hashes[w] = hashes[w] * BASE + np.uint64(hash_bytes(rest))
            break
        hashes[open_words] = hashes[open_words] * BASE + joined[starts[open_words] + i] + np.uint64(1)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return mix(hashes), np.searchsorted(bounds, starts, side="right")


def hash_bytes(data: bytes) -> int:
    """A 64-bit hash of a long word's remainder."""
    value = 0
    for at in range(0, len(data), 8):
        value = (value * 0x100000001B3 ^ int.from_bytes(data[at : at + 8], "little")) & (1 << 64) - 1
    return value


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``n`` words: text number, hash and count, sorted by text and hash.

    A text of fewer words has one shingle of all its words; one without words
    has none.
    """
    words, text = word_hashes(texts)
    total = np.zeros(len(words), np.uint64)
    whole = np.ones(len(words), bool)
    for k in range(n):
        same = np.zeros(len(words), bool)
        same[: len(words) - k] = text[k:] == text[: len(words) - k] if k else True
        shifted = np.zeros(len(words), np.uint64)
        shifted[: len(words) - k] = mix(words[k:] + np.uint64(k + 1))
        total += np.where(same, shifted, np.uint64(0))
        whole = same
    first = np.diff(text, prepend=-1) > 0
    use = whole | first
    # Text number and a 48-bit hash in one integer, which sorts faster than two columns.
    packed = np.sort((text[use].astype(np.uint64) << np.uint64(48)) | (mix(total[use]) >> np.uint64(16)))
    at = np.flatnonzero(np.diff(packed, prepend=~packed[:1]))
    distinct = packed[at]
    return (distinct >> np.uint64(48)).astype(np.int64), distinct & np.uint64((1 << 48) - 1), np.diff(at, append=len(packed))
