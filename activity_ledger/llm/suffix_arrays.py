"""Suffix arrays of byte strings by induced sorting, with numpy.

A suffix is small if it sorts before the next one.  Those leftmost in a run of
small suffixes are sorted first, and all others follow from their order.  Both
inducing passes handle one first byte at a time, for all its suffixes at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


def _leftmost_small(data: np.ndarray) -> np.ndarray:
    """Places of the leftmost suffix of each run of small ones."""
    ends = np.append(np.flatnonzero(data[1:] != data[:-1]), len(data) - 1)
    rises = np.append(data[ends[:-1]] < data[ends[:-1] + 1], False)
    small = np.repeat(rises, np.diff(ends, prepend=-1))
    return np.flatnonzero(small[1:] & ~small[:-1]) + 1


def _deal(places: np.ndarray, data: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append places to the buckets of their bytes, in the order given."""
    byte = data[places]
    order = np.argsort(byte, kind="stable")
    cuts = np.flatnonzero(np.diff(byte[order])) + 1
    for part in np.split(places[order], cuts) if len(places) else ():
        buckets[data[part[0]]].append(part)


def _with_runs(found: list[np.ndarray], data: np.ndarray, byte: int) -> np.ndarray:
    """A bucket's suffixes, and those that put more of the same byte before them."""
    wave = np.concatenate(found) if found else np.zeros(0, np.int64)
    waves = [wave]
    while len(wave):
        wave = wave[wave > 0] - 1
        wave = wave[data[wave] == byte]
        waves.append(wave)
    return np.concatenate(waves)


def _induce(data: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, from that of the leftmost small ones."""
    seeds, large, small = ([[] for _ in range(256)] for _ in range(3))
    _deal(leftmost, data, seeds)
    _deal(np.array([len(data) - 1]), data, large)
    for byte in range(256):
        large[byte] = _with_runs(large[byte], data, byte)
        before = np.concatenate([large[byte], *seeds[byte]])
        before = before[before > 0] - 1
        _deal(before[data[before] > byte], data, large)
    for byte in reversed(range(256)):
        falling = _with_runs(small[byte], data, byte)
        before = np.concatenate([falling, large[byte][::-1]])
        before = before[before > 0] - 1
        _deal(before[data[before] < byte], data, small)
        small[byte] = falling[::-1]
    return np.concatenate([part for pair in zip(large, small, strict=True) for part in pair])


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of suffixes ``a`` and ``b``, up to ``most``."""
    length = np.zeros(len(a), np.int64)
    going = np.flatnonzero(most > 0)
    while len(going):
        differ = words[a[going] + length[going]] ^ words[b[going] + length[going]]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        length[going] += same
        going = going[(same == 8) & (length[going] < most[going])]
    return np.minimum(length, most)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one integer, the first byte lowest."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data) + 1].copy().view("<u8").ravel()


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Places of all suffixes of some bytes, in order."""
    leftmost = _leftmost_small(data)
    if len(leftmost) > 1:
        # Each piece from one leftmost place to the next gets a number by its rank.
        size = np.diff(leftmost, append=len(data)) + 1
        number = np.full(len(data), -1)
        number[leftmost] = np.arange(len(leftmost))
        ranked = number[_induce(data, leftmost)]
        ranked = ranked[ranked >= 0]
        a, b = ranked[:-1], ranked[1:]
        most = np.where(size[a] == size[b], size[a], 0)
        last = len(leftmost) - 1  # this piece ends with the data and equals no other
        most[(a == last) | (b == last)] = 0
        same = (most > 0) & (_common(_words(data), leftmost[a], leftmost[b], most) == most)
        rank = np.empty(len(leftmost), np.int64)
        rank[ranked] = np.cumsum(np.append(True, ~same))
        # The pieces' own suffixes have too large an alphabet for buckets; ranks of pairs order them.
        depth = 1
        while rank.max() < len(rank):
            after = np.append(rank[depth:], np.zeros(min(depth, len(rank)), np.int64))
            pairs = rank << 32 | after
            order = np.argsort(pairs, kind="stable")
            rank[order] = np.cumsum(np.diff(pairs[order], prepend=-1) != 0)
            depth *= 2
        leftmost = leftmost[np.argsort(rank)]
    return _induce(data, leftmost)


def string_groups(data: np.ndarray, length: int) -> np.ndarray:
    """Number the strings of ``length`` bytes at each place; equal strings get equal numbers.

    Places too close to the end for a whole string get numbers of their own.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    order = suffix_array(data)
    before = np.empty(len(data), np.int64)
    before[order] = np.append(-1, order[:-1])
    # Common prefixes in text order: one place's is that of the place before it less
    # one, if the same byte precedes both suffixes.  Blocks bound what is compared.
    place = np.arange(len(data))
    follows = (place % BLOCK > 0) & (before > 0)
    follows[1:] &= data[:-1] == data[before[1:] - 1]
    heads = np.flatnonzero(~follows)
    most = np.minimum(len(data) - np.maximum(heads, before[heads]), BLOCK + length)
    common = _common(_words(data), heads, np.maximum(before[heads], 0), np.where(before[heads] < 0, 0, most))
    size = np.diff(heads, append=len(data))
    prefix = np.repeat(common + heads, size) - place
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(prefix[order] < length) - 1
    return group
