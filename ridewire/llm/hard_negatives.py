"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Vectors are packed into shards, each with a cover tree.  An extra coordinate
gives all of a shard's vectors one norm, so that a high inner product means a
small angle, and a node's covering radius bounds the products of all vectors
below it.  The search opens the most promising node first, passes over nodes
outside the score windows of all its anchors and multiplies exactly in leaves.

Blocks of anchors and shards are laid out as a grid.  A cell is one task, and
each shard is copied once for each row of the grid rather than for each block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.common import python_ready, stored

PACKED_NUMBERS = 1 << 18  # components in a shard or in a block of anchors
CELL_SIDE = 4  # shards and blocks that meet in a task
LEAF_ROWS = 64
MOST_CHILDREN = 32
NONE = np.iinfo(np.int64).min  # score of an empty place in a list

SHARDS = "part long, width int, ids binary, labels binary, vectors binary, nodes binary, centres binary"
BLOCKS = "part long, width int, keys binary, ids binary, labels binary, vectors binary, windows binary"
FOUND = "query long, place int, vec_id long, score long"

NODE = np.dtype([("radius", "f8"), ("start", "i8"), ("stop", "i8"), ("child", "i8"), ("last_child", "i8")])


class CoverTree(NamedTuple):
    """A tree over vectors of equal norm ``reach``; a leaf holds the rows ``start`` to ``stop`` of ``order``."""

    nodes: np.ndarray
    centres: np.ndarray
    order: np.ndarray


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def cover_tree(vectors: np.ndarray) -> CoverTree:
    """Cover ``vectors`` by balls whose radius at least halves from level to level.

    The centres of a node's children are further apart than their radius.
    Where vectors are so scattered that a node would need more than
    ``MOST_CHILDREN``, its last child is a leaf with all that is left.
    """
    norms = _norms(vectors)
    points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max(initial=0) ** 2 - norms**2, 0))])
    nodes: list[tuple] = []
    centres, order = [], []
    placed = 0

    def apart(rows: np.ndarray, centre: int) -> np.ndarray:
        return _norms(points[rows] - points[centre])

    waiting = [(np.arange(len(points)), 0, False)]
    for rows, centre, is_leaf in waiting:  # grows while it is read, so children have neighbouring numbers
        distances = apart(rows, centre)
        radius = distances.max(initial=0)
        centres.append(centre)
        if is_leaf or len(rows) <= LEAF_ROWS or radius == 0:
            order.append(rows)
            nodes.append((radius, placed, placed + len(rows), 0, 0))
            placed += len(rows)
            continue
        child = len(waiting)
        while len(rows):
            near = distances <= radius / 2
            if len(waiting) - child == MOST_CHILDREN:
                near[:] = True
            waiting.append((rows[near], centre, len(waiting) - child == MOST_CHILDREN))
            rows = rows[~near]
            if len(rows):
                centre = rows[0]
                distances = apart(rows, centre)
        nodes.append((radius, 0, 0, child, len(waiting)))
    return CoverTree(np.array(nodes, NODE), vectors[centres], np.concatenate(order))


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating-point products are exact below 2**53."""
    reach = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * max(1, left.shape[1])
    if reach < 2**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


class Candidates(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray
    centres: np.ndarray


class Anchors(NamedTuple):
    """Anchors with score windows: ``windows[i, w]`` is the lowest and highest score of window ``w``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    windows: np.ndarray


class Best:
    """The first ``k`` candidates in each window of each anchor."""

    def __init__(self, anchors: Anchors, k: int):
        self.low, self.high = anchors.windows[..., 0], anchors.windows[..., 1]
        self.scores = np.full((*self.low.shape, k), NONE)
        self.ids = np.zeros((*self.low.shape, k), np.int64)

    def wanted(self, rows: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Which of the anchors ``rows`` may find something between the bounds."""
        least = np.maximum(self.low[rows], self.scores[rows, :, -1])
        return ((upper[:, None] >= least) & (lower[:, None] <= self.high[rows])).any(axis=1)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of candidates, whose ids ascend."""
        k, every = self.scores.shape[2], np.arange(len(rows))
        for w in range(self.low.shape[1]):
            fits = (scores >= self.low[rows, w, None]) & (scores <= self.high[rows, w, None])
            left = np.where(fits, scores, NONE)
            best, found = [self.scores[rows, w]], [self.ids[rows, w]]
            for _ in range(min(k, len(ids))):  # the first of equal scores has the smallest id
                at = left.argmax(axis=1)
                best.append(left[every, at][:, None])
                found.append(ids[at][:, None])
                left[every, at] = NONE
            best, found = np.concatenate(best, axis=1), np.concatenate(found, axis=1)
            first = np.lexsort((found, ~best), axis=1)[:, :k]
            self.scores[rows, w] = np.take_along_axis(best, first, 1)
            self.ids[rows, w] = np.take_along_axis(found, first, 1)


def search(anchors: Anchors, shard: Candidates, best: Best, same_label: bool) -> int:
    """Descend ``shard``'s tree for all anchors at once; returns how many products it took."""
    reach = _norms(shard.vectors).max(initial=0)
    sizes = _norms(anchors.vectors) * reach
    width = 2 * np.arcsin(np.clip(shard.nodes["radius"] / (2 * reach or 1), 0, 1))
    products = 0

    def bounds(rows: np.ndarray, node: int) -> tuple[np.ndarray, np.ndarray]:
        """Highest and lowest inner product with any vector below the node."""
        size = np.maximum(sizes[rows], 1e-300)
        angle = np.arccos(np.clip(anchors.vectors[rows] @ shard.centres[node] / size, -1, 1))
        slack = 1e-6 * size
        return (size * np.cos(np.maximum(angle - width[node], 0)) + slack,
                size * np.cos(np.minimum(angle + width[node], np.pi)) - slack)

    everyone = np.arange(len(anchors.ids))
    upper, lower = bounds(everyone, 0)
    heap = [(-upper.max(initial=0), 0, everyone, upper, lower)]
    while heap:
        _, node, rows, upper, lower = heapq.heappop(heap)
        wanted = best.wanted(rows, upper, lower)  # lists have filled since the node was put here
        rows = rows[wanted]
        if not len(rows):
            continue
        _, start, stop, child, last_child = shard.nodes[node]
        for below in range(child, last_child):
            upper, lower = bounds(rows, below)
            wanted = best.wanted(rows, upper, lower)
            if wanted.any():
                heapq.heappush(heap, (-upper[wanted].max(), below, rows[wanted], upper[wanted], lower[wanted]))
        if stop > start:
            scores = _products(anchors.vectors[rows], shard.vectors[start:stop])
            products += scores.size
            fits = anchors.labels[rows, None] == shard.labels[None, start:stop]
            fits = fits & (anchors.ids[rows, None] != shard.ids[None, start:stop]) if same_label else ~fits
            best.add(rows, shard.ids[start:stop], np.where(fits, scores, NONE))
    return products


def _packs(batches: Iterator[pa.RecordBatch], width_at: int) -> Iterator[tuple[int, int, list]]:
    """Rows with vectors of equal width, up to a shard's size, with a number for each pack."""
    part = TaskContext.get().partitionId() << 32
    held: dict[int, list] = {}
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            width = len(row[width_at])
            rows = held.setdefault(width, [])
            rows.append(row)
            if len(rows) * width >= PACKED_NUMBERS:
                yield part, width, held.pop(width)
                part += 1
    for width, rows in held.items():
        yield part, width, rows
        part += 1


def _row(names: str, *values) -> pa.RecordBatch:
    part, width, *arrays = values
    columns = [pa.array([part], pa.int64()), pa.array([width], pa.int32()), *(pa.array([a.tobytes()]) for a in arrays)]
    return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in names.split(", ")])


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of ``vec_id, label, vector`` rows with their trees; ids ascend within a leaf."""
    for part, width, rows in _packs(batches, 2):
        ids, labels, vectors = (np.array(c, t) for c, t in zip(zip(*sorted(rows)), (np.int64, np.int64, np.float64)))
        tree = cover_tree(vectors)
        yield _row(SHARDS, part, width, ids[tree.order], labels[tree.order], vectors[tree.order], tree.nodes, tree.centres)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``query, vec_id, label, vector, windows`` rows."""
    for part, width, rows in _packs(batches, 3):
        types = (np.int64, np.int64, np.int64, np.float64, np.int64)
        yield _row(BLOCKS, part, width, *(np.array(c, t) for c, t in zip(zip(*rows), types)))


def _search_cell(k: int, same_label: bool):
    def run(blocks: pa.Table, shards: pa.Table) -> pa.Table:
        found: list[np.ndarray] = []
        for block in blocks.to_pylist():
            width = block["width"]
            keys, ids, labels, windows = (np.frombuffer(block[c], np.int64) for c in ("keys", "ids", "labels", "windows"))
            anchors = Anchors(ids, labels, np.frombuffer(block["vectors"]).reshape(-1, width), windows.reshape(len(ids), -1, 2))
            best = Best(anchors, k)
            for columns in shards.to_batches(max_chunksize=1):
                shard = columns.to_pylist()[0]
                search(anchors, Candidates(
                    np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["labels"], np.int64),
                    np.frombuffer(shard["vectors"]).reshape(-1, width), np.frombuffer(shard["nodes"], NODE),
                    np.frombuffer(shard["centres"]).reshape(-1, width)), best, same_label)
            row, window, place = np.nonzero(best.scores > NONE)
            found.append(np.stack([keys[row], window, best.ids[row, window, place], best.scores[row, window, place]]))
        columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
        return pa.table([pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2]), pa.array(columns[3])],
                        names=["query", "place", "vec_id", "score"])

    return run


def _first_in_windows(queries: DataFrame, shards: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``query, place`` (of the window)``, rank, vec_id, score`` of the first ``k`` candidates in each window."""
    blocks = stored(queries.mapInArrow(_gather, BLOCKS), "anchor-blocks")
    rows, columns = (max(1, math.ceil(side.count() / CELL_SIDE)) for side in (blocks, shards))

    def side(packs: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        packs = packs.withColumn(own, F.pmod(F.xxhash64("part"), F.lit(n)))
        return packs.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))

    cells = ("width", "row", "column")
    left = side(blocks, "row", rows, "column", columns).groupBy(*cells)
    right = side(shards, "column", columns, "row", rows).groupBy(*cells)
    found = left.cogroup(right).applyInArrow(_search_cell(k, same_label), FOUND)
    order = Window.partitionBy("query", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels that score almost as high.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Components count as ``floor(scale * x)``, and scores are inner products
    with the anchor, higher ones first, ties by smaller vec_id.  Rows for which
    ``is_anchor`` holds are the anchors.  An anchor's positives are its first
    ``positives`` rows of the same label and another id.  Its negatives are the
    first rows of other labels whose score is at least ``least_percent`` of the
    positive's and not above it; a positive with a negative score has none.

    Rows with a null id, label or vector take no part, nor do those with an
    empty vector or a null, NaN or infinite component; vectors of other widths
    are not comparable.  A repeated row is a row of its own.  Fewer matches
    give fewer rows, an empty table none.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = python_ready(vectors).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)).where(usable)
    whole = whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))

    def dealt(rows: DataFrame) -> DataFrame:
        """Evenly in packs as large as they may be."""
        numbers = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
        return rows.repartition(max(1, math.ceil(numbers / PACKED_NUMBERS)), F.xxhash64("vec_id"))

    shards = stored(dealt(whole.select("vec_id", "label", "vector")).mapInArrow(_plant, SHARDS), "cover-trees")
    anchors = whole.where("is_anchor").select(F.monotonically_increasing_id().alias("query"), "vec_id", "label", "vector")
    anchors = stored(anchors, "anchors")
    everything = F.array(F.lit(NONE + 1), F.lit(2**63 - 1))
    near = _first_in_windows(dealt(anchors).withColumn("windows", everything), shards, positives, True)
    near = stored(near.select("query", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # one window for each positive, by its rank; places without a positive have an empty one
    score = F.col("positive_score")
    lowest = F.ceil(score.cast("decimal(38,0)") * least_percent / 100).cast("long")
    bounds = near.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("rank", F.array(lowest, score)))).alias("bounds"))
    windows = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda r: F.coalesce(
        F.try_element_at("bounds", r), F.array(F.lit(1), F.lit(0)).cast("array<bigint>"))))
    queries = anchors.join(bounds, "query").select("query", "vec_id", "label", "vector", windows.alias("windows"))
    found = _first_in_windows(dealt(queries), shards, negatives, False)
    found = found.select("query", (F.col("place") + 1).alias("positive_rank"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = anchors.select("query", F.col("vec_id").alias("anchor_id"))
    pairs = near.withColumnRenamed("rank", "positive_rank").join(named, "query")
    return found.join(pairs, ["query", "positive_rank"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
