"""Quality scores from trusted good documents and unlabelled web text.

Bad documents come in ever new kinds, so no set of them is representative.
The classifier therefore learns from positives and unlabelled text alone.  It
minimises the unbiased estimate of the classification risk: with the share
``prior`` of good documents in all text, the risk on bad documents is the risk
on all text less ``prior`` times the risk on trusted good ones.  An estimate
below zero would mean overfitting, so a step that leads there is shortened.

The share of good documents is estimated first.  Ranked by a provisional
score, the top of all text holds hardly anything but good documents, and there
the ratio of all text to trusted text gives their share.

Each text is turned into a short vector of measures once.  Both the fit and
the estimate of the share run over the vectors of all documents: every task
adds up its own rows, and only the sums, whose number depends on the number of
measures alone, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_ledger.llm.shingles import chunks, word_hashes
from activity_ledger.llm.tables import keep

SYMBOLS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
OTHER_MEASURES = 13
WIDTH = len(SYMBOLS) + OTHER_MEASURES

#: Weight of the penalty on squared weights, which are in units of a measure's standard deviation.
RIDGE = 1e-3
BINS = 400


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)


def _share_of_repeats(of: np.ndarray, item: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of a text's items that occurred before in it, and that of its most frequent one."""
    order = np.lexsort((item, of))
    of, item = of[order], item[order]
    new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(item, prepend=item[:1]) != 0))
    runs = np.diff(new, append=len(of))
    total = np.maximum(np.bincount(of, minlength=texts), 1)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, of[new], runs)
    return 1 - np.bincount(of[new], minlength=texts) / total, most / total


def measures(texts: list[bytes]) -> np.ndarray:
    """One row of measures per UTF-8 text: its length, mix of characters, and repetition.

    Shares of characters enter as square roots, which spreads the small ones.
    """
    n = len(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    of = np.repeat(np.arange(n), sizes + 1)
    counts = np.bincount(of * 256 + data, minlength=256 * n).reshape(n, 256)
    counts[:, 0x20] -= 1  # the space that follows each text here
    total = np.maximum(sizes, 1)[:, None]
    upper, digits = counts[:, 0x41:0x5B].sum(1), counts[:, 0x30:0x3A].sum(1)
    letters = upper + counts[:, 0x61:0x7B].sum(1) + counts[:, 0xC0:].sum(1)
    doubled = np.bincount(of[1:], (data[1:] == data[:-1]) & (data[1:] != 0x20), minlength=n)

    lowered = _lower(data).tobytes()
    bounds = np.cumsum(sizes + 1)
    word, word_of = word_hashes([lowered[b - s - 1 : b - 1] for b, s in zip(bounds, sizes, strict=True)])
    words = np.bincount(word_of, minlength=n)
    repeated, most = _share_of_repeats(word_of, word, n)
    pairs = word_of[1:] == word_of[:-1]
    pair = (word[1:] * np.uint64(0x9E3779B97F4A7C15) + word[:-1])[pairs]
    pairs_repeated, _ = _share_of_repeats(word_of[1:][pairs], pair, n)
    stutter = np.bincount(word_of[1:], pairs & (word[1:] == word[:-1]), minlength=n)

    root = lambda part: np.sqrt(part / total[:, 0])
    columns = [
        np.log1p(sizes),
        np.log1p(sizes) ** 2 / 10,
        letters / np.maximum(words, 1),
        root(upper),
        root(digits),
        root(counts[:, 0x0A]),
        root(counts[:, 0x20]),
        root(counts[:, 0x80:].sum(1)),
        root(doubled),
        repeated,
        most,
        pairs_repeated,
        stutter / np.maximum(words, 1),
    ]
    return np.column_stack([np.sqrt(counts[:, SYMBOLS] / total), *columns]).astype(np.float32)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunks(batch.column("text")):
            part = batch.slice(start, end - start)
            rows = measures(part.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(np.arange(end - start + 1, dtype=np.int32) * WIDTH, rows.ravel())
            yield pa.RecordBatch.from_arrays([part.column("key"), lists], ["key", "x"])


def measure_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures of every whole text, as a stored table (key, x).  NULL counts as empty."""
    plain = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return keep(plain.mapInArrow(_measured, "key bigint, x array<float>"), "quality-measures")


@dataclass
class Scorer:
    """A fitted linear classifier on standardised measures."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # the last one is the constant
    prior: float = 0.5

    def margins(self, x: np.ndarray) -> np.ndarray:
        return _standard(x, self.center, self.spread) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a document with these measures is good."""
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -40, 40)))


def _standard(x: np.ndarray, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised measures, at most 8 deviations from the mean, and a constant."""
    z = np.clip((x - center) / spread, -8, 8)
    return np.column_stack([z, np.ones(len(z))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), WIDTH).astype(float)


def _sums(rows: DataFrame, per_batch) -> np.ndarray:
    """Add up a vector of fixed length over all rows (x, trusted)."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + per_batch(_matrix(batch.column("x")), np.asarray(batch.column("trusted"), bool))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["slot", "part"])

    parts = rows.select("x", "trusted").mapInArrow(partial, "slot int, part double")
    return np.array([r["total"] for r in parts.groupBy("slot").agg(F.sum("part").alias("total")).orderBy("slot").collect()])


def _moments(x: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    return np.concatenate([[len(x), trusted.sum()], x.sum(0), (x * x).sum(0)])


def _fit(rows: DataFrame, start: Scorer, prior: float, n: float, n_trusted: float, steps: int = 25) -> Scorer:
    """Minimise the risk by Newton steps over all rows."""
    size = WIDTH + 1
    upper = np.triu_indices(size)
    center, spread = start.center, start.spread

    def evaluate(weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        def per_batch(x: np.ndarray, trusted: np.ndarray) -> np.ndarray:
            z = _standard(x, center, spread)
            margin = z @ weights
            good = 1 / (1 + np.exp(-margin))
            loss = np.logaddexp(0, margin)  # of calling a document good that is bad
            curve = (z * (good * (1 - good))[:, None]).T @ z
            known = z[trusted].sum(0)
            return np.concatenate([[loss.sum(), loss[trusted].sum()], good @ z, known, curve[upper]])

        s = _sums(rows, per_batch)
        penalty = RIDGE * np.append(weights[:-1], 0.0)
        known = prior * s[2 + size : 2 + 2 * size] / n_trusted
        bad_risk = s[0] / n - prior * s[1] / n_trusted
        risk = s[0] / n - known @ weights + penalty @ weights / 2
        curve = np.zeros((size, size))
        curve[upper] = s[2 + 2 * size :] / n
        curve = curve + np.triu(curve, 1).T + np.diag(np.append(np.full(WIDTH, RIDGE), 1e-6))
        return risk, bad_risk, s[2 : 2 + size] / n - known + penalty, curve

    weights = start.weights
    risk, _, slope, curve = evaluate(weights)
    step, taken = -np.linalg.solve(curve, slope), 1.0
    for _ in range(steps):
        new = weights + taken * step
        new_risk, bad_risk, new_slope, new_curve = evaluate(new)
        if new_risk > risk + 1e-9 or bad_risk < 0:
            taken /= 4
            if taken < 1e-2:
                break
            continue
        gained, weights, risk = risk - new_risk, new, new_risk
        if gained < 1e-5:
            break
        step, taken = -np.linalg.solve(new_curve, new_slope), 1.0
    return Scorer(center, spread, weights, prior)


def _estimated_prior(rows: DataFrame, scorer: Scorer, n: float, n_trusted: float) -> float:
    """Share of good documents, from the part of the ranking where the estimate is tightest."""

    def per_batch(x: np.ndarray, trusted: np.ndarray) -> np.ndarray:
        place = np.minimum((scorer.score(x) * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(place, minlength=BINS), np.bincount(place[trusted], minlength=BINS)]).astype(float)

    s = _sums(rows, per_batch)
    above, known = s[:BINS][::-1].cumsum() / n, s[BINS:][::-1].cumsum() / n_trusted
    doubt = math.sqrt(math.log(40) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(n_trusted))
    some = known > 0
    best = np.argmin((above[some] + doubt) / known[some])
    return float(np.clip(above[some][best] / known[some][best], 0.05, 0.95))


def train(measured: DataFrame, trusted: DataFrame) -> Scorer:
    """Fit a scorer to all measured texts, of which those with a key in ``trusted`` are known to be good.

    ``trusted`` is a one-column table of distinct keys.  Without any such text
    every document gets the same score of 0.5.
    """
    known = trusted.select(F.col(trusted.columns[0]).cast("long").alias("key"), F.lit(True).alias("trusted"))
    rows = measured.join(known, "key", "left").select("x", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    rows = keep(rows, "quality-training")
    s = _sums(rows, _moments)
    if not len(s) or not s[1]:
        return Scorer(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH + 1))
    n, n_trusted = s[0], s[1]
    center = s[2 : 2 + WIDTH] / n
    spread = np.sqrt(np.maximum(s[2 + WIDTH :] / n - center**2, 1e-8))
    first = _fit(rows, Scorer(center, spread, np.zeros(WIDTH + 1)), 0.5, n, n_trusted)
    prior = _estimated_prior(rows, first, n, n_trusted)
    return _fit(rows, first, prior, n, n_trusted)


def score_measured(measured: DataFrame, scorer: Scorer) -> DataFrame:
    """The measured texts' scores as (key, score), from 0 to 1."""

    @F.pandas_udf("double")
    def scored(x: pd.Series) -> pd.Series:
        return pd.Series(scorer.score(np.stack(x.to_list()).astype(float)) if len(x) else [], dtype=float)

    return measured.select("key", scored("x").alias("score"))


def held_out(key: Column) -> Column:
    """Whether a document is in the third that no model learns from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1
