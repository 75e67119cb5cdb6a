"""Toxicity scores learned from confirmed examples and unlabelled text.

The classifier never needs clean labels.  It minimises the non-negative
positive-unlabelled risk (Kiryo et al., 2017): the loss of unlabelled text as
clean, less the share that toxic text is expected to add to it, never below
zero.  Features are words and word beginnings, so inflected and compounded
forms of a toxic stem count too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.common import fold, python_ready

PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-_/\\"
STEMS = (4, 5)
PRIOR_FEATURES = 10  # most telling words, from which a missing class prior is estimated
SCORES_SCHEMA = "doc_id long, score double"


def _features(word: str) -> set[str]:
    """A word without outer punctuation, and its beginnings marked ``*``."""
    word = word.strip(PUNCTUATION)
    return {word, *(word[:n] + "*" for n in STEMS if len(word) >= n)} if word else set()


def _words(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each feature, toxic and unlabelled apart."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update({f for w in _words(text) for f in _features(w)})
    names = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in (counts[1], counts[0]))],
        names=["feature", "toxic", "unlabelled"])


class WordIndex:
    """Positions of the chosen features that occur in a text."""

    LIMIT = 500_000

    def __init__(self, features: dict[str, int]):
        self.features = features
        self.seen: set[str] = set()
        self.active: dict[str, list[int]] = {}

    def of(self, text: str | None) -> list[int]:
        words = _words(text)
        new = words - self.seen
        if new:
            if len(self.seen) > self.LIMIT:
                self.seen, self.active, new = set(), {}, words
            self.seen |= new
            for word in new:
                if found := [self.features[f] for f in _features(word) if f in self.features]:
                    self.active[word] = found
        return sorted({i for w in words & self.active.keys() for i in self.active[w]})


def nn_pu_fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 400, rate: float = 0.05,
              decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier under the non-negative PU risk.

    Rows are feature vectors.  Loss is logistic; steps are Adam's over all
    rows.  When the estimated risk of clean text falls below zero, the step
    goes the other way, which keeps the fit from treating unlabelled toxic
    rows as clean.
    """
    size = positive.shape[1]
    theta = np.zeros(size + 1, np.float32)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def pull(rows: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        return np.append(slopes @ rows, slopes.sum()) / max(1, len(rows))

    for step in range(1, rounds + 1):
        at_p = 1 / (1 + np.exp(-(positive @ theta[:-1] + theta[-1])))
        at_u = 1 / (1 + np.exp(-(unlabelled @ theta[:-1] + theta[-1])))
        as_clean = -np.log(np.clip(1 - at_u, 1e-9, 1)).mean() + prior * np.log(np.clip(1 - at_p, 1e-9, 1)).mean()
        clean_slope = pull(unlabelled, at_u) - prior * pull(positive, at_p)
        slope = prior * pull(positive, at_p - 1) + clean_slope if as_clean >= 0 else -clean_slope
        slope[:-1] += decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


class ToxicityModel(NamedTuple):
    """A fitted linear classifier over word features; ``features`` is a broadcast of their positions."""

    features: Broadcast | None
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """A function from texts to probabilities, for use within one task."""
        if self.features is None:
            return lambda texts: np.zeros(len(texts))
        words = WordIndex(self.features.value)

        def score(texts: pa.Array) -> np.ndarray:
            sums = np.array([self.weights[words.of(t)].sum() for t in texts.to_pylist()], np.float64) + self.bias
            return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, unlabelled_sample: int = 9000,
                 max_features: int = 2000, prior: float | None = None) -> ToxicityModel:
    """Learn to tell toxic text from ``docs`` and their ``labels``.

    ``labels`` (``doc_id``, ``toxic``) may be used in full: leave out what is
    held out.  Rows with ``toxic`` 1 are the confirmed examples.  Labelled rows,
    whatever their label, are the unlabelled text; where only toxic ones are
    labelled, any documents are.  ``prior`` is the share of toxic text among
    those.  If not given, it is that of labelled rows or, where these are all
    toxic, what explains how often the most telling words occur in unlabelled
    text.  The fit uses at most ``sample`` and ``unlabelled_sample`` documents,
    chosen by hash.  Null text counts as empty and null labels as unlabelled.  Without any
    confirmed example every score is 0.
    """
    spark = python_ready(docs).sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where("doc_id is not null")
    share = marks.agg(F.avg("toxic")).first()[0]
    if not share:
        return ToxicityModel(None, np.zeros(0), 0.0)
    if prior is None and share < 1:
        prior = float(share)

    def chosen(rows: DataFrame, most: int, toxic: int) -> DataFrame:
        return rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("is_toxic", F.lit(toxic))

    # at most sample + unlabelled_sample ids, so they are sent to every task
    unlabelled = marks if share < 1 else texts.where("doc_id is not null")
    ids = chosen(marks.where("toxic = 1"), sample, 1).unionByName(chosen(unlabelled, unlabelled_sample, 0))
    ids = spark.createDataFrame(ids.collect(), ids.schema)
    examples = texts.join(F.broadcast(ids), "doc_id").select("text", "is_toxic")
    counts = examples.mapInArrow(_count_features, "feature string, toxic long, unlabelled long")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled"))
    # features far more common in toxic text than in unlabelled text, which holds toxic text too
    n_toxic, n_any = (max(1, ids.where(F.col("is_toxic") == toxic).count()) for toxic in (1, 0))
    rate_toxic, rate_any = F.col("toxic") / F.lit(n_toxic), F.col("unlabelled") / F.lit(n_any)
    strength = (rate_toxic - rate_any) / F.sqrt(rate_toxic + rate_any + 1e-3)
    best = counts.where((F.col("toxic") >= 3) & (rate_toxic > 2 * rate_any)).orderBy(strength.desc(), "feature")
    telling = best.limit(max_features).collect()
    features = {row.feature: i for i, row in enumerate(telling)}
    if prior is None:
        first = telling[:PRIOR_FEATURES]
        prior = sum(r.unlabelled for r in first) / n_any / max(1e-9, sum(r.toxic for r in first) / n_toxic)
    prior = min(max(prior, 1e-4), 0.9)
    index = spark.sparkContext.broadcast(features)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIndex(index.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([words.of(t) for t in batch.column(0).to_pylist()], pa.list_(pa.int32()))],
                names=["is_toxic", "features"])

    rows = examples.mapInArrow(present, "is_toxic int, features array<int>").collect()
    tables = []
    for toxic in (1, 0):
        own = [r.features for r in rows if r.is_toxic == toxic]
        table = np.zeros((len(own), len(features)), np.float32)
        for i, found in enumerate(own):
            table[i, found] = 1
        tables.append(table)
    return ToxicityModel(index, *nn_pu_fit(*tables, prior))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCORES_SCHEMA)


def held_out_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1,
                      threshold: float = 0.7) -> DataFrame:
    """Scores for all documents, learned without the labels of one fold.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    learned = fold("doc_id", folds) != held
    scores = toxicity_scores(docs, fit_toxicity(docs.where(learned), labels.where(learned)))
    return scores.select("doc_id", (fold("doc_id", folds) == held).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those scored ``threshold`` or more, all columns as they were."""
    model = fit_toxicity(docs, labels)
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(at)) < threshold))

    return docs.mapInArrow(clean, docs.schema)
