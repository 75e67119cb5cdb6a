"""Document quality from a generalised additive model with pairwise terms.

Every text becomes a few dozen shape features, each cut into bins.  Shallow
trees are boosted in turn on one feature at a time, then on pairs of features,
and each tree is added to its feature's table.  What remains of the model is
one table per feature and pair, so a score is a sum of looked-up numbers that
can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.common import fold, python_ready, stored

BINS, PAIR_BINS = 32, 8
FEATURES = ["length", "upper", "digit", "space", "line", "stop", "comma", "mark", "pipe", "wide", "words", "word_length",
            "distinct", "repeated", "marked_words", "line_length", "distinct_lines", "distinct_triples"]
_KINDS = np.zeros((256, 9), np.float32)
for _column, _characters in enumerate([
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".", b",", b"!?*#$%&@^~=<>{}[]\\/_+", b"|", bytes(range(128, 256))]):
    _KINDS[list(_characters), _column] = 1


def describe(text: str | None) -> list[float]:
    """Shape features of one text, in the order of ``FEATURES``; shares are of characters or words."""
    text = text or ""
    data = np.frombuffer(text.encode(errors="replace"), np.uint8)
    kinds = np.bincount(data, minlength=256).astype(np.float32) @ _KINDS / max(1, len(data))
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n = max(1, len(words))
    return [np.log1p(len(data)), *kinds.tolist(), np.log1p(len(words)), len(text) / n, len(set(words)) / n**0.8,
            sum(map(eq, words, words[1:])) / n, sum(not w[-1].isalnum() for w in words) / n, len(text) / max(1, len(lines)),
            len(set(lines)) / max(1, len(lines)), len(set(zip(words, words[1:], words[2:]))) / n]


def describe_all(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row, from its whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], names=["doc_id", "features"])

    texts = python_ready(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, features array<float>")


class AdditiveModel(NamedTuple):
    """Bin edges per feature, a table per feature and a table per pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of feature values."""
        bins = self.bins(values)
        total = np.full(len(values), self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        coarse = bins * PAIR_BINS // BINS
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[i] * PAIR_BINS + coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _tree(slopes: np.ndarray, curves: np.ndarray, leaves: int = 4, smooth: float = 2.0) -> np.ndarray:
    """A shallow regression tree over ordered bins, as the value it gives each bin."""
    g, h = np.concatenate([[0], np.cumsum(slopes)]), np.concatenate([[0], np.cumsum(curves)])

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (h[b] - h[a] + smooth)

    cuts = [0, len(slopes)]
    for _ in range(leaves - 1):
        options = [(gain(a, m) + gain(m, b) - gain(a, b), m) for a, b in zip(cuts, cuts[1:]) for m in range(a + 1, b)]
        best = max(options, default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(slopes))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = -(g[b] - g[a]) / (h[b] - h[a] + smooth)
    return out


def fit_additive(values: np.ndarray, labels: np.ndarray, cycles: int = 60, pairs: int = 10, rate: float = 0.2) -> AdditiveModel:
    """Boost trees feature by feature, then on the pairs that explain most of what is left."""
    share = np.clip(labels.mean(), 1e-4, 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    model = AdditiveModel(base, edges, np.zeros((values.shape[1], BINS)), [], np.zeros((0, PAIR_BINS**2)))
    bins = model.bins(values)
    total = np.full(len(values), base)

    def step(own: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(own, p - labels, size), np.bincount(own, p * (1 - p), size)

    for _ in range(cycles):
        for table, own in zip(model.tables, bins):
            tree = rate * _tree(*step(own, BINS))
            table += tree
            total += tree[own]
    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[i] * PAIR_BINS + coarse[j] for i, j in combinations(range(len(bins)), 2)}

    def promise(pair: tuple[int, int]) -> float:
        slopes, curves = step(cells[pair], PAIR_BINS**2)
        return float((slopes**2 / (curves + 2)).sum())

    chosen = sorted(cells, key=promise, reverse=True)[:pairs]
    tables = np.zeros((len(chosen), PAIR_BINS**2))
    for _ in range(cycles // 2):
        for table, pair in zip(tables, chosen):
            slopes, curves = (x.reshape(PAIR_BINS, PAIR_BINS) for x in step(cells[pair], PAIR_BINS**2))
            # one cut across the first feature, then a tree along the second on either side
            halves = max(((_halves(slopes, curves, m), m) for m in range(1, PAIR_BINS)), key=lambda x: x[0])[1]
            tree = np.empty((PAIR_BINS, PAIR_BINS))
            tree[:halves] = _tree(slopes[:halves].sum(0), curves[:halves].sum(0), 2)
            tree[halves:] = _tree(slopes[halves:].sum(0), curves[halves:].sum(0), 2)
            table += rate * tree.ravel()
            total += rate * tree.ravel()[cells[pair]]
    return model._replace(pairs=chosen, pair_tables=tables)


def _halves(slopes: np.ndarray, curves: np.ndarray, cut: int) -> float:
    """How well two sides of a cut can be fitted along the other feature."""
    return float(sum((s.sum(0) ** 2 / (c.sum(0) + 2)).sum() for s, c in ((slopes[:cut], curves[:cut]), (slopes[cut:], curves[cut:]))))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0, threshold: float = 0.3,
                   sample: int = 50_000) -> DataFrame:
    """Probability that each document is of good quality, learned without the labels of one fold.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; null is unlabelled).
    At most ``sample`` labelled documents outside the fold, chosen by hash,
    are used for the fit; without any, every score is 0.5.  Null text counts
    as empty.  Repeated rows are scored each.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    features = stored(describe_all(docs), "quality-features")
    known = labels.where((fold("doc_id", folds) != held) & F.col("quality").isNotNull())
    known = known.select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    rows = features.join(known, "doc_id").orderBy("doc_id").toPandas()
    if len(rows):
        model = fit_additive(np.stack(rows.features.to_numpy()).astype(np.float64), rows.quality.to_numpy(np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column(1).flatten(), np.float64).reshape(-1, len(FEATURES))
            scores = model.score(values) if len(rows) else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    scores = features.mapInArrow(run, "doc_id long, score double")
    return scores.select("doc_id", (fold("doc_id", folds) == held).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
