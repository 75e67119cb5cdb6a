"""Exact nearest vectors by integer inner product.

Queries and candidates are packed into matrices.  Every pair of a query block
and a candidate shard is one tile: a matrix product, from which each query's
best few survive.  The survivors meet in a tree of merges, so no task ever
holds more than a few lists per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewire.llm.common import python_ready, stored

TILE_NUMBERS = 1 << 18  # components per packed matrix
FAN_IN = 16
PACKED = "part long, width int, ids binary, matrix binary"
LISTS = "block long, tile long, query_ids binary, vec_ids binary, scores binary"
NONE = np.iinfo(np.int64).min  # score of an empty place in a list


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matrices of vectors of equal width, in ascending order of id."""
    part = TaskContext.get().partitionId() << 32
    held: dict[int, list] = {}

    def packed(width: int) -> pa.RecordBatch:
        nonlocal part
        rows = sorted(held.pop(width), key=lambda r: r[0])
        part += 1
        matrix = np.array([r[1] for r in rows], np.float64)
        return pa.RecordBatch.from_arrays(
            [pa.array([part - 1], pa.int64()), pa.array([width], pa.int32()),
             pa.array([np.array([r[0] for r in rows], np.int64).tobytes()]), pa.array([matrix.tobytes()])],
            names=["part", "width", "ids", "matrix"])

    for batch in batches:
        for vec_id, vector in zip(*(c.to_pylist() for c in batch.columns)):
            rows = held.setdefault(len(vector), [])
            rows.append((vec_id, vector))
            if len(rows) * max(1, len(vector)) >= TILE_NUMBERS:
                yield packed(len(vector))
    for width in list(held):
        yield packed(width)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating-point products are exact below 2**53."""
    reach = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if reach < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _search_tiles(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, part, width, query_ids, queries, vec_ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                own, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(vec_ids, np.int64)
                scores = _products(np.frombuffer(queries).reshape(-1, width), np.frombuffer(vectors).reshape(-1, width))
                scores[own[:, None] == ids[None, :]] = NONE
                rows = np.arange(len(own))
                best, found = np.full((len(own), k), NONE), np.zeros((len(own), k), np.int64)
                for place in range(min(k, len(ids))):  # the first of equal scores has the smallest id
                    at = scores.argmax(axis=1)
                    best[:, place], found[:, place] = scores[rows, at], ids[at]
                    scores[rows, at] = NONE
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), pa.array([part], pa.int64()), pa.array([query_ids]),
                     pa.array([found.tobytes()]), pa.array([best.tobytes()])],
                    names=["block", "tile", "query_ids", "vec_ids", "scores"])

    return run


def _merge(k: int):
    """Merge the lists that share a block and a tile number."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        columns = {n: table.column(n).to_pylist() for n in ("query_ids", "vec_ids", "scores")}
        ids = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, k) for x in columns["vec_ids"]], axis=1)
        scores = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, k) for x in columns["scores"]], axis=1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        return pa.table({
            "block": [key[0].as_py()], "tile": [key[1].as_py()], "query_ids": [columns["query_ids"][0]],
            "vec_ids": [np.take_along_axis(ids, order, 1).tobytes()], "scores": [np.take_along_axis(scores, order, 1).tobytes()]})

    return run


def _unpack(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, vec_ids, scores in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                own, scores = np.frombuffer(query_ids, np.int64), np.frombuffer(scores, np.int64)
                full = scores > NONE
                columns = (np.repeat(own, k), np.tile(np.arange(1, k + 1), len(own)), np.frombuffer(vec_ids, np.int64), scores)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[full], t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                    names=["query_id", "rank", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Components
    count as ``floor(scale * x)``.  Rows for which ``is_query`` holds are the
    queries; all other rows are candidates of each, itself excepted.  Equal
    scores go to the smaller vec_id.  Vectors with a null id, and those null, empty or
    holding null, NaN or infinite components, take no part; vectors of another
    length than the query's are not comparable to it.  Repeated rows are found
    as often as they occur.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = python_ready(vectors).where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0)).where(usable)
    whole = whole.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"),
                         F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    shards = stored(whole.select("vec_id", "vector").mapInArrow(_pack, PACKED), "vector-shards")
    # queries are dealt anew into blocks as large as a tile allows, so that few blocks meet each shard
    queries = whole.where("is_query")
    count, width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, math.ceil(count * (width or 1) / TILE_NUMBERS))
    dealt = queries.repartition(blocks, F.xxhash64("vec_id")).select("vec_id", "vector")
    packed = stored(dealt.mapInArrow(_pack, PACKED), "query-blocks")

    tiles = shards.join(packed.select(F.col("part").alias("block"), "width", F.col("ids").alias("query_ids"),
                                      F.col("matrix").alias("queries")), "width")
    tiles = tiles.select("block", "part", "width", "query_ids", "queries", "ids", "matrix")
    # dealt by tile, not by width, which most vectors share
    lists = stored(tiles.repartition("block", "part").mapInArrow(_search_tiles(k), LISTS), "nearest-lists")
    left = shards.count()
    while left > 1:
        left = math.ceil(left / FAN_IN)
        lists = lists.withColumn("tile", F.pmod(F.xxhash64("tile"), F.lit(left)))
        lists = lists.groupBy("block", "tile").applyInArrow(_merge(k), LISTS)
    return lists.mapInArrow(_unpack(k), "query_id long, rank int, vec_id long, score long")
