"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are per document, while toxic language shows in single words.  So the
model is built in three steps from a bounded sample of labelled documents:

1. Words, beginnings and endings of words that occur in toxic documents far
   more often than chance allows become features.
2. A word of a toxic document with such a feature counts as tagged toxic, and
   a two-state chain (neutral, toxic) is fitted to these tags.
3. The chain's marginals, summed over a document, are scaled to a probability
   that the document is labelled toxic.

Scoring runs forward and backward over the whole text.  Words without a
feature all have the same potentials, so a stretch of them is one precomputed
matrix power, and only the words with features take a step of their own.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = re.compile(r"\w+")
AFFIXES = range(3, 7)
WINDOW = 32
FARTHEST = 256
SCORED = "score double, spans array<struct<start:int,end:int,probability:double>>"


def features(word: str) -> list[str]:
    """The word itself and its beginnings and endings."""
    lengths = [n for n in AFFIXES if n < len(word)]
    return [word, *[word[:n] + "-" for n in lengths], *["-" + word[-n:] for n in lengths]]


def _shorter(feature: str) -> set[str]:
    """The affixes that every word with this feature has, too."""
    core = feature.strip("-")
    affixes = features(core)[1:]
    if feature.endswith("-"):
        affixes = [f for f in affixes if f.endswith("-")]
    elif feature.startswith("-"):
        affixes = [f for f in affixes if f.startswith("-")]
    return set(affixes)


def telling_features(texts: list[list[str]], toxic: np.ndarray, chance: float = 0.01) -> list[str]:
    """Features that mark toxic documents, the strongest of each family of affixes.

    A feature counts if its documents are toxic so much more often than others
    that, over all features tried, ``chance`` is the expected number of such
    accidents (Chernoff's bound on the binomial tail).
    """
    rate = toxic.mean() if len(toxic) else 0.0
    if not 0 < rate < 1:
        return []
    words: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
    for text, label in zip(texts, toxic, strict=True):
        words[bool(label)].update(set(text))
    seen: Counter[str] = Counter()
    for word, n in words[True].items():
        for f in features(word):
            seen[f] += n
    needed = math.log((len(seen) + 1) / chance)
    often = {f: n for f, n in seen.items() if n * math.log(1 / rate) > needed}
    elsewhere: Counter[str] = Counter()
    for word, n in words[False].items():
        for f in features(word):
            if f in often:
                elsewhere[f] += n

    def surprise(f: str) -> float:
        n = often[f] + elsewhere[f]
        share = often[f] / n
        if share <= max(rate, 0.5):
            return 0.0
        rest = (1 - share) * math.log((1 - share) / (1 - rate)) if share < 1 else 0.0
        return n * (share * math.log(share / rate) + rest)

    strength = {f: x for f in often if (x := surprise(f)) > needed}
    chosen: list[str] = []
    related: set[str] = set()
    for f in sorted(strength, key=lambda f: (-strength[f], len(f), f)):
        family = _shorter(f)
        if f not in related and not family & set(chosen):
            chosen.append(f)
            related |= family
    return sorted(chosen)


@dataclass
class Chain:
    """A fitted two-state chain; state 1 is toxic."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        step = np.exp(self.moves) * np.array([1.0, math.exp(self.bias)])
        powers = [np.eye(2)]
        for _ in range(FARTHEST):
            power = powers[-1] @ step
            powers.append(power / power.sum())
        self._powers = [tuple(map(float, p.ravel())) for p in powers]
        self._moves = tuple(map(float, np.exp(self.moves).ravel()))
        self._known: dict[str, float | None] = {}

    def _weigh(self, words: set[str]) -> None:
        """Look up the summed weight of new words' features; words without any get None."""
        if len(self._known) > 500_000:
            self._known.clear()
        for word in words.difference(self._known):
            found = [self.weights[f] for f in features(word) if f in self.weights]
            self._known[word] = sum(found) if found else None

    def marginals(self, places: list[int], weights: list[float], length: int) -> list[float]:
        """Probability of the toxic state at the given places of a text of ``length`` words.

        After ``FARTHEST`` words without a feature the chain has forgotten
        where it came from, so longer stretches use that power.
        """
        m00, m01, m10, m11 = self._moves
        ahead, a, b, last = [], 1.0, 1.0, -1
        for place, weight in zip(places, weights, strict=True):
            p, q, r, s = self._powers[min(place - last - 1, FARTHEST)]
            a, b = a * p + b * r, a * q + b * s
            e = math.exp(min(weight + self.bias, 50.0))
            a, b = a * m00 + b * m10, (a * m01 + b * m11) * e
            a, b = a / (a + b), b / (a + b)
            ahead.append((a, b))
            last = place
        result, c, d, nxt = [], 1.0, 1.0, length
        for i in range(len(places) - 1, -1, -1):
            p, q, r, s = self._powers[min(nxt - places[i] - 1, FARTHEST)]
            c, d = p * c + q * d, r * c + s * d
            a, b = ahead[i]
            result.append(b * d / (a * c + b * d))
            e = math.exp(min(weights[i] + self.bias, 50.0))
            c, d = m00 * c + m01 * e * d, m10 * c + m11 * e * d
            c, d, nxt = c / (c + d), d / (c + d), places[i]
        return result[::-1]

    def evidence(self, words: list[str]) -> tuple[list[int], list[float]]:
        """Places of the words with features, and their marginals."""
        distinct = set(words)
        self._weigh(distinct)
        known = self._known
        if all(known[w] is None for w in distinct):
            return [], []
        found = [(i, known[w]) for i, w in enumerate(words) if known[w] is not None]
        places = [i for i, _ in found]
        return places, self.marginals(places, [w for _, w in found], len(words))

    def document(self, marginals: list[float]) -> float:
        """Probability that a document with these marginals is labelled toxic."""
        base, total, largest = self.scale
        x = base + total * math.log1p(sum(marginals)) + largest * max(marginals, default=0.0)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, x))))

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Score of a text, and its toxic spans as (start, end, probability) in code points."""
        text = text or ""
        words = WORDS.findall(text)
        places, marginals = self.evidence([w.lower() for w in words])
        spans = []
        if places:
            at = [m.span() for m in WORDS.finditer(text)]
            spans = [(*at[i], p) for i, p in zip(places, marginals, strict=True) if p >= 0.5]
        return self.document(marginals), spans


def _fit_chain(texts: list[list[str]], toxic: np.ndarray, names: list[str], most_windows: int, steps: int = 80) -> Chain:
    """Maximum-likelihood fit to windows around the words with features, by gradient ascent.

    The first ``most_windows`` windows are taken.  A text's last window is
    filled up with words that have no feature.
    """
    column = {f: i for i, f in enumerate(names)}
    kinds: dict[tuple[int, ...], int] = {(): 0}  # words with the same features are one kind
    kind_of: dict[str, int] = {}
    rows, tags = [], []
    for text, label in zip(texts, toxic, strict=True):
        if len(rows) >= most_windows:
            break
        for word in set(text).difference(kind_of):
            kind_of[word] = kinds.setdefault(tuple(column[f] for f in features(word) if f in column), len(kinds))
        kind = [kind_of[w] for w in text]
        for start in range(0, len(kind), WINDOW):
            window = kind[start : start + WINDOW]
            window += [0] * (WINDOW - len(window))
            if any(window) or len(rows) % 4 == 0:
                rows.append(window)
                tags.append([bool(label) and k > 0 for k in window])
    if not rows:
        return Chain({f: 1.0 for f in names})
    x, y = np.array(rows), np.array(tags, float)
    active = np.zeros((len(kinds), len(names)))
    for kind, i in kinds.items():
        active[i, list(kind)] = 1
    n, length = x.shape
    moved = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    weights, bias, moves = np.ones(len(names)), -3.0, np.zeros((2, 2))
    momentum = [np.zeros(len(names)), 0.0, np.zeros((2, 2))]
    for _ in range(steps):
        potential = np.stack([np.ones((n, length)), np.exp(np.minimum(bias + active @ weights, 50.0))[x]], axis=2)
        step = np.exp(moves)
        ahead, behind = np.empty((length, n, 2)), np.ones((length, n, 2))
        state = np.ones((n, 2))
        for t in range(length):
            state = (state @ step if t else state) * potential[:, t]
            state /= state.sum(1, keepdims=True)
            ahead[t] = state
        for t in range(length - 2, -1, -1):
            later = (behind[t + 1] * potential[:, t + 1]) @ step.T
            behind[t] = later / later.sum(1, keepdims=True)
        both = ahead * behind
        expected = (both / both.sum(2, keepdims=True))[:, :, 1].T
        pairs = ahead[:-1, :, :, None] * step * (behind[1:] * potential.transpose(1, 0, 2)[1:])[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        surplus = np.bincount(x.ravel(), (y - expected).ravel(), minlength=len(kinds))
        slopes = [active.T @ surplus / n - 0.001 * weights, surplus.sum() / n, (moved - pairs.sum((0, 1))) / n - 0.001 * moves]
        momentum = [0.9 * m + s for m, s in zip(momentum, slopes, strict=True)]
        weights, bias, moves = weights + 0.1 * momentum[0], bias + 0.1 * momentum[1], moves + 0.1 * momentum[2]
    return Chain(dict(zip(names, weights.tolist(), strict=True)), float(bias), moves)


def _fit_scale(marginals: list[list[float]], toxic: np.ndarray, steps: int = 25) -> tuple[float, float, float]:
    """Logistic regression of the label on a document's marginals, by Newton's method."""
    x = np.array([[1.0, math.log1p(sum(m)), max(m, default=0.0)] for m in marginals])
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w = w + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * w)
    return tuple(map(float, w))


def fit(texts: Iterable[str | None], toxic: Iterable[int], most_windows: int = 8_000) -> Chain:
    """Fit a model to labelled texts, and its chain to ``most_windows`` windows of them.

    Texts are taken in the order of a hash, so the windows are a fair sample.

    Repeated texts count once, so that a much-copied document does not make
    all its words telling.  Without labels of both kinds every text gets one
    same score.
    """
    distinct = {(text or "", int(label)) for text, label in zip(texts, toxic, strict=True)}
    labelled = sorted(distinct, key=lambda pair: (zlib.crc32(pair[0].encode("utf-8", "replace")), pair))
    words = [WORDS.findall(text.lower()) for text, _ in labelled]
    labels = np.array([label for _, label in labelled], float)
    if not labelled:
        return Chain(scale=(-50.0, 0.0, 0.0))
    names = telling_features(words, labels)
    chain = _fit_chain(words, labels, names, most_windows) if names else Chain()
    scale = _fit_scale([chain.evidence(w)[1] for w in words], labels)
    return Chain(chain.weights, chain.bias, chain.moves, scale)


def held_out(key: Column) -> Column:
    """Whether a document is in the quarter that no model learns from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most: int = 6_000,
    most_chars: int = 100_000_000,
    most_windows: int = 8_000,
) -> Chain:
    """Fit a model to a bounded sample of labelled documents outside the held-out quarter.

    The sample has at most ``most`` documents and ``most_chars`` code points,
    none of them in a text with over a hundredth of that.  The chain is fitted
    to ``most_windows`` windows of 32 words.  The documents are chosen by a
    hash of their key, so reruns choose the same ones.  Rows without a label or
    a key are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
        .groupBy(key)
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64(key), key)
        .limit(most)
    )
    found = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen.withColumnRenamed(key, "key")), "key")
        .withColumn("size", F.coalesce(F.length("text"), F.lit(0)))
        .where(F.col("size") <= most_chars // 100)
    )
    # Only the sizes, at most one per chosen document or copy of it, are summed up in one place.
    sizes = found.select("key", "size").groupBy("key").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.orderBy(F.xxhash64("key"), "key").rowsBetween(Window.unboundedPreceding, 0))
    within = sizes.withColumn("upto", upto).where(F.col("upto") <= most_chars).select("key")
    rows = found.join(F.broadcast(within), "key").select("text", "label").toPandas()
    return fit(rows["text"], rows["label"], most_windows)


def score_texts(text: Column, model: Chain) -> Column:
    """Score whole texts: a struct of ``score`` and toxic ``spans``.

    NULL counts as empty, and a text without words gets the score of one
    without toxic words.
    """

    @F.pandas_udf(SCORED)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.score(t) for t in texts], columns=["score", "spans"])

    return scored(text)
