"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text falls into a bin, and the model is a lookup table per
feature and per chosen pair of features.  The tables are sums of shallow trees,
boosted in cycles over the features, so each explains what the others leave.
A score adds one entry of every table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "repeated_words",
    "line_words",
    "capitals",
    "symbols",
    "punctuation",
    "exclamations",
    "digits",
)
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_PUNCTUATION = b".,;:?!-\"'()"
_DIGITS = b"0123456789"

MAX_SAMPLE = 50_000


def features(text: str | None) -> list[float]:
    """The measures named in ``FEATURES``; shares of a text without words or characters are 0."""
    data = (text or "").encode("utf-8", "replace")
    found = data.split()
    n, size = max(len(found), 1), max(len(data), 1)
    share = lambda drawn: (len(data) - len(data.translate(None, drawn))) / size
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return [
        np.log1p(len(found)),
        lengths.sum() / n,
        np.count_nonzero(lengths <= 3) / n,
        len(set(found)) / n,
        sum(map(eq, found, found[1:])) / n,
        np.log1p(n / (data.count(b"\n") + 1)),
        share(_CAPITALS),
        share(_SYMBOLS),
        share(_PUNCTUATION),
        data.count(b"!") / size,
        share(_DIGITS),
    ]


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([features(t) for t in texts], float).reshape(-1, len(FEATURES))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; scores are log odds until ``score`` maps them to 0 ... 1."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    bias: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f])]
        for (f, g), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[f], x[:, f]), np.searchsorted(self.coarse[g], x[:, g])]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, prior: float) -> np.ndarray:
    """Leaf value per bin of a tree that splits the ordered bins where the gain is largest."""
    if depth and len(gradient) > 1:
        g, h = np.cumsum(gradient), np.cumsum(weight) + prior
        gain = g[:-1] ** 2 / h[:-1] + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + prior)
        cut = int(np.argmax(gain)) + 1
        sides = (slice(None, cut), slice(cut, None))
        return np.concatenate([_tree(gradient[s], weight[s], depth - 1, prior) for s in sides])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + prior))


def _quadrants(gradient: np.ndarray, weight: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts each of two features once."""
    best, values = 0.0, np.zeros_like(gradient)
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarter = lambda t: (
        t[:-1, :-1],
        t[:-1, -1:] - t[:-1, :-1],
        t[-1:, :-1] - t[:-1, :-1],
        t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1],
    )
    parts = [(a, b + prior) for a, b in zip(quarter(g), quarter(h))]
    gain = sum(a**2 / b for a, b in parts)
    if gain.size:
        i, j = np.unravel_index(np.argmax(gain), gain.shape)
        best = float(gain[i, j])
        leaf = [float((a / b)[i, j]) for a, b in parts]
        values[: i + 1, : j + 1], values[: i + 1, j + 1 :] = leaf[0], leaf[1]
        values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaf[2], leaf[3]
    return best, values


def fit_additive_model(
    x: np.ndarray,
    y: np.ndarray,
    bins: int = 48,
    pair_bins: int = 12,
    cycles: int = 200,
    rate: float = 0.1,
    n_pairs: int = 6,
    prior: float = 1.0,
) -> AdditiveModel:
    """Learn log odds of ``y`` (0 or 1): first a table per feature, then one for the pairs that still explain most."""
    cut = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) for c in x.T] if len(x) else [np.zeros(0)] * x.shape[1]
    model = AdditiveModel(cut(bins), cut(pair_bins))
    model.bias = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    fine = [np.searchsorted(e, c) for e, c in zip(model.edges, x.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    odds = np.full(len(x), model.bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(cycles):
        for f, table in enumerate(model.tables):
            gradient, weight = slopes()
            sums = [np.bincount(fine[f], v, len(table)) for v in (gradient, weight)]
            step = rate * _tree(*sums, depth=2, prior=prior)
            table += step
            odds += step[fine[f]]

    coarse = [np.searchsorted(e, c) for e, c in zip(model.coarse, x.T)]
    shape = lambda f, g: (len(model.coarse[f]) + 1, len(model.coarse[g]) + 1)

    def best_cut(f: int, g: int) -> tuple[float, np.ndarray]:
        cell = coarse[f] * shape(f, g)[1] + coarse[g]
        sums = [np.bincount(cell, v, np.prod(shape(f, g))).reshape(shape(f, g)) for v in slopes()]
        return _quadrants(*sums, prior=prior)

    gains = {p: best_cut(*p)[0] for p in combinations(range(x.shape[1]), 2)}
    for pair in sorted(gains, key=lambda p: (-gains[p], p))[:n_pairs]:
        model.pairs[pair] = np.zeros(shape(*pair))
    for _ in range(cycles):
        for (f, g), table in model.pairs.items():
            step = rate * best_cut(f, g)[1]
            table += step
            odds += step[coarse[f], coarse[g]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> AdditiveModel:
    """Fit the model to ``labels(doc_id, quality)`` over the texts of ``docs(doc_id, text)``.

    At most ``max_sample`` labelled documents are used, picked by a hash of
    doc_id; all are if there are fewer.  Null labels and labels without a
    document are ignored.  Without labels every text scores one half.
    """
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").cast("double").alias("_label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_sample)
    measured = F.pandas_udf(lambda texts: pd.Series(list(_matrix(texts))), "array<double>")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # max_sample rows of two numbers
    rows = texts.select("doc_id", "_label", measured("text").alias("x")).toPandas().sort_values("doc_id")
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit_additive_model(x, rows["_label"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """0 to 1 for each text, higher for better ones; null and empty texts are scored like any other."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(_matrix(texts)))

    return scored(text)
