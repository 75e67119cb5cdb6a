"""Near-duplicate classes by consistent weighted sampling.

Texts are compared by the weighted Jaccard similarity of their five-word
shingles.  The weights are damped TF-IDF: the rarest shingle counts a tenth
more than one found everywhere, so texts that share four fifths of their
wording are near-duplicates even if many others share it too.  Improved consistent weighted sampling (Ioffe, 2010) gives every text
samples that two texts share with a probability equal to their similarity.
Texts that agree in a whole band of samples are compared in full.

Within a band's bucket all texts first meet one hub, which settles most groups
of copies.  A bucket whose texts are then one class is done, however large.
In any other bucket every text meets all texts of other classes, in tiles of
bounded size.  Only the samples are left to chance: they miss a similar pair
with a low probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.common import python_ready, rows_with_ids, stored
from ridewire.llm.shingles import Shingles, mix, portions, shingle

WORDS = 5
BANDS, ROWS = 10, 3  # a pair of similarity 0.8 shares no band once in about 1,300 times
TILE, TILE_BYTES = 1024, 4 << 20  # texts on either side of a tile, and their size
ALIKE = 14  # samples of 30 that must agree before two texts are compared in full
RARITY = 0.1  # what it adds to a shingle's weight, alike when sampling and when comparing
CELLS = 1 << 20  # hashed shingle frequencies, a table of fixed size
BLOCK = 1 << 14


def _frequencies(words: int):
    """Texts per hashed shingle, as one row per block of the table that is not all zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in portions(texts):
                cells += np.bincount((shingle(texts[part], words).ids & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        blocks = [b for b in range(CELLS // BLOCK) if cells[b * BLOCK:(b + 1) * BLOCK].any()]
        kind = np.min_scalar_type(int(cells.max(initial=0)))
        values = [cells[b * BLOCK:(b + 1) * BLOCK].astype(kind).tobytes() for b in blocks]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(values, pa.binary())], names=["block", "cells"])

    return run


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(*(c.to_pylist() for c in batch.columns)):
            sums[block] = sums.get(block, 0) + np.frombuffer(cells, f"u{len(cells) // BLOCK}").astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "cells"])


def shingle_weights(texts: DataFrame, words: int = WORDS) -> np.ndarray:
    """Inverse document frequency per hashed shingle, over all ``texts`` (one binary column).

    Each cell also counts the rare shingles that fall into it.  Their average
    and three standard deviations are taken as the least a cell can tell, so
    rare shingles weigh the same and the table works alike at any corpus size.
    The values are relative to that of a rare shingle, so the largest is 1.
    """
    blocks = texts.mapInArrow(_frequencies(words), "block int, cells binary")
    cells = np.zeros(CELLS, np.float64)
    for row in blocks.repartition("block").mapInArrow(_add_blocks, "block int, cells binary").collect():
        cells[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.cells, np.int64)
    usual = np.median(cells)
    frequency = np.maximum(cells - usual, max(1.0, 3 * np.sqrt(usual)))
    inverse = np.log1p(max(1, texts.count()) / frequency)
    return (inverse / inverse.max()).astype(np.float32)


def weigh(found: Shingles, inverse: np.ndarray) -> np.ndarray:
    """TF-IDF weights, both factors damped.

    What a large group of near copies shares is as frequent as boilerplate.
    Undamped, the few words in which copies differ would outweigh it.
    """
    rarity = inverse[(found.ids & np.uint64(CELLS - 1)).astype(np.int64)]
    return (1 + np.log(found.counts, dtype=np.float32)) * (1 + RARITY * rarity)


class Sampler:
    """Improved consistent weighted samples of weighted shingle sets."""

    SIZE = 4096

    def __init__(self, samples: int):
        random = np.random.default_rng(7)
        self.multipliers = random.integers(0, 2**63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
        gamma = random.gamma(2.0, 1.0, (2, self.SIZE)).astype(np.float32)
        self.rate, self.inverse, self.log_c = gamma[0], 1 / gamma[0], np.log(gamma[1])
        self.shift = ((np.arange(self.SIZE) + 0.5) / self.SIZE).astype(np.float32)

    def sample(self, found: Shingles, weights: np.ndarray) -> np.ndarray:
        """One 64-bit value per text and sample."""
        log_weight = np.log(weights).astype(np.float32)
        sizes = np.diff(np.append(found.starts, len(found.ids)))
        out = np.empty((len(found.starts), len(self.multipliers)), np.uint64)
        spread = mix(found.ids)
        for k, multiplier in enumerate(self.multipliers):
            bits = spread * multiplier
            a = (bits >> np.uint64(52)).astype(np.int32)
            b = (bits >> np.uint64(40)).astype(np.int32) & 4095
            shift = self.shift[(bits >> np.uint64(28)).astype(np.int32) & 4095]
            step = np.floor(log_weight * self.inverse[a] + shift)
            rank = self.log_c[b] - self.rate[a] * (step - shift + 1)
            least = np.flatnonzero(rank == np.repeat(np.minimum.reduceat(rank, found.starts), sizes))
            chosen = least[np.searchsorted(least, found.starts)]
            out[:, k] = mix(found.ids[chosen] * np.uint64(1024) + (step[chosen].astype(np.int64) & 1023).astype(np.uint64))
        return out


def _bands(weights, words: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(bands * rows)
        factors = np.array([pow(1_000_003, k, 2**64) for k in range(rows)], np.uint64)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in portions(texts):
                found = shingle(texts[part], words)
                samples = sampler.sample(found, weigh(found, weights.value)).reshape(-1, bands, rows)
                keys = mix((samples * factors).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), bands).cast(pa.list_(pa.int64()))
                own = batch.slice(part.start, part.stop - part.start)
                marks = pa.array([m.tobytes() for m in samples.reshape(len(own), -1).astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), keys, marks],
                                                 names=["doc_id", "node", "bands", "marks"])

    return run


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with one byte per sample of both texts, those that agree in ``ALIKE`` or more."""
    for batch in batches:
        if batch.num_rows:
            marks = [np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for i in (2, 3)]
            yield batch.filter(pa.array((marks[0] == marks[1]).sum(axis=1) >= ALIKE)).select([0, 1])


def _similar(weights, words: int, threshold: float):
    """Of pairs with both texts, those whose weighted Jaccard similarity reaches the threshold."""
    def vectors(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        out = []
        for part in portions(texts):
            found = shingle(texts[part], words)
            weight = weigh(found, weights.value)
            out.extend(zip(np.split(found.ids, found.starts[1:]), np.split(weight, found.starts[1:])))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub_vector = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                nodes, hubs, texts, hub_texts = (c.to_pylist() for c in batch.slice(at, 200).columns)
                links = []
                for node, hub, hub_text, (ids, weight) in zip(nodes, hubs, hub_texts, vectors(texts)):
                    if hub != last:
                        last, hub_vector = hub, vectors([hub_text])[0]
                    other_ids, other = hub_vector
                    place = np.minimum(np.searchsorted(other_ids, ids), len(other_ids) - 1)
                    shared = np.minimum(weight, other[place])[other_ids[place] == ids].sum()
                    if shared >= threshold * (weight.sum() + other.sum() - shared):
                        links.append((node, hub))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])

    return run


def connected(links: DataFrame) -> DataFrame:
    """Components of an undirected graph: ``node`` and the smallest node of its component, ``root``.

    ``links`` has columns ``a`` and ``b``.  Every round takes the smallest root
    among a node's neighbours and then the root's own root, so the rounds grow
    with the logarithm of a chain's length.
    """
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links", narrow=True)
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots", narrow=True)
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next"))
        up = roots.select(F.col("node").alias("up"), F.col("root").alias("up_root"))
        step = lower.join(up, F.col("next") == F.col("up")).select("node", "root", F.least("next", "up_root").alias("next"))
        step = stored(step, "roots", narrow=True)
        roots = step.select("node", F.col("next").alias("root"))
        if step.where("next <> root").isEmpty():
            return roots


def _tiles(members: DataFrame, classes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Texts by ``bucket``, dealt so that any two of different classes in a bucket meet in a tile.

    A bucket is cut into chunks, and a tile holds two of them or one with
    itself.  The largest class has chunks of its own, which only meet others.
    """
    placed = stored(members.join(classes, "node").join(candidates.select("node", F.length("text").alias("size")), "node"), "placed", narrow=True)
    load = F.greatest(F.count("*") / TILE, F.sum("size") / TILE_BYTES)
    sizes = placed.groupBy("bucket", "root").agg(load.alias("load"), F.count("*").alias("n"))
    sizes = sizes.groupBy("bucket").agg(F.max(F.struct("load", "root")).alias("main"), F.sum("load").alias("load"), F.sum("n").alias("n"), F.count("*").alias("classes"))
    sizes = sizes.where("classes > 1 and n > 2")  # two texts have met already, as one is the hub
    sizes = stored(sizes.select("bucket", F.col("main.root").alias("main"), F.ceil("main.load").cast("int").alias("first"),
                                F.greatest(F.lit(1), F.ceil(F.col("load") - F.col("main.load"))).cast("int").alias("rest")), "mixed-buckets", narrow=True)
    placed = placed.join(sizes, "bucket")
    is_main, digest = F.col("root") == F.col("main"), F.xxhash64("node")
    own = F.when(is_main, F.pmod(digest, "first")).otherwise(F.col("first") + F.pmod(digest, "rest")).cast("int")
    others = F.sequence(F.when(is_main, F.col("first")).otherwise(0), F.col("first") + F.col("rest") - 1)
    placed = placed.withColumn("own", own).withColumn("other", F.explode(others))
    placed = placed.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                           (F.col("own") > F.col("other")).alias("right"), "root", "node")
    tile = ["bucket", "low", "high"]
    return placed.join(candidates, "node").select(*tile, "right", "root", "bands", "marks", "text").repartition(*tile).sortWithinPartitions(*tile)


def _tile_links(weights, words: int, threshold: float):
    """Of sorted tiles, pairs of classes that hold similar texts: enough of them to connect all that belong together."""
    def links(tile: pa.Table) -> Iterator[tuple[int, int]]:
        bucket, within = tile.column(0)[0].as_py(), tile.column(1)[0] == tile.column(2)[0]
        right, root = tile.column(3).to_numpy(), tile.column(4).to_numpy()
        bands = np.array(tile.column(5).to_pylist(), np.int64)
        marks = np.frombuffer(b"".join(tile.column(6).to_pylist()), np.uint8).reshape(len(root), -1)
        left = np.flatnonzero(~right)
        right = left if within else np.flatnonzero(right)
        agree = np.zeros((len(left), len(right)), np.uint8)
        for one, other in zip(marks[left].T, marks[right].T):
            agree += one[:, None] == other
        alike = (agree >= ALIKE) & (root[left][:, None] != root[right])
        if not alike.any():
            return
        texts = tile.column(7).to_pylist()
        found = [shingle(texts[part], words) for part in portions(texts)]
        weight = np.concatenate([weigh(f, weights.value) for f in found]).astype(np.float64)
        sizes = np.concatenate([np.diff(np.append(f.starts, len(f.ids))) for f in found])
        starts = np.cumsum(sizes) - sizes
        total = np.add.reduceat(weight, starts)
        distinct, place = np.unique(np.concatenate([f.ids for f in found]), return_inverse=True)
        own = np.zeros(len(distinct))
        label = root.copy()
        for row, i in zip(alike, left):
            near = right[row]
            near = near[(label[near] != label[i]) & (near > i if within else True)]
            # a pair that shares several buckets is compared in the first
            near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == bucket]
            if not len(near):
                continue
            mine = slice(starts[i], starts[i] + sizes[i])
            own[place[mine]] = weight[mine]
            begins = np.cumsum(sizes[near]) - sizes[near]
            at = np.arange(sizes[near].sum()) + np.repeat(starts[near] - begins, sizes[near])
            shared = np.add.reduceat(np.minimum(weight[at], own[place[at]]), begins)
            own[place[mine]] = 0
            for j in near[shared >= threshold * (total[i] + total[near] - shared)]:
                if label[j] != label[i]:
                    yield int(root[i]), int(root[j])
                    label[label == label[j]] = label[i]

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, last = [], None
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            start = 0
            for at, key in enumerate(keys):
                if key != last:
                    if at > start:
                        held.append(batch.slice(start, at - start))
                    if held:
                        yield pa.Table.from_batches(held)
                    held, last, start = [], key, at
            if len(keys) > start:
                held.append(batch.slice(start))
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in tiles(batches):
            if pairs := list(links(tile)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pairs)], names=["a", "b"])

    return run


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after joining those whose roots ``links`` connects."""
    links = stored(links, "links", narrow=True)
    if links.isEmpty():
        return classes
    roots = connected(links).select(F.col("node").alias("root"), F.col("root").alias("new"))
    return stored(classes.join(roots, "root", "left").select("node", F.coalesce("new", "root").alias("root")), "roots", narrow=True)


def _placed(docs: DataFrame, threshold: float, words: int) -> DataFrame:
    """``doc_id``, text hash ``node`` and class ``root`` of every document."""
    spark = python_ready(docs).sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("node"), text.cast("binary").alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(texts.select("text"), words))
    samples = texts.mapInArrow(_bands(weights, words, BANDS, ROWS), "doc_id long, node long, bands array<long>, marks binary")
    sampled = stored(samples, "text-samples")

    # texts of every bucket that holds more than one
    members = stored(sampled.select("node", F.explode("bands").alias("bucket")).distinct(), "buckets", narrow=True)
    several = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(stored(several, "crowded-buckets", narrow=True), "bucket"), "buckets", narrow=True)
    nodes = members.select("node").distinct()
    classes = stored(nodes.select("node", F.col("node").alias("root")), "roots", narrow=True)
    known = sampled.join(classes, "node").groupBy("node").agg(F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    candidates = known.join(texts.select("node", "text"), "node").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("bands", "marks", "text")))
    candidates = stored(candidates, "candidates")

    placed = members.join(candidates.select("node", "marks"), "node")
    hubs = placed.groupBy("bucket").agg(F.min(F.struct("node", "marks")).alias("hub"))
    hubs = stored(hubs.select("bucket", "hub.*").toDF("bucket", "hub", "hub_marks"), "hubs", narrow=True)
    met = placed.join(hubs, "bucket").where("node <> hub").select("node", "hub", "marks", "hub_marks")
    pairs = stored(met.mapInArrow(_alike, "node long, hub long").distinct(), "alike", narrow=True)
    other = candidates.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
    full = pairs.join(candidates.select("node", "text"), "node").join(other, "hub").select("node", "hub", "text", "hub_text")
    classes = _merged(classes, full.mapInArrow(_similar(weights, words, threshold), "a long, b long"))
    classes = _merged(classes, _tiles(members, classes, candidates).mapInArrow(_tile_links(weights, words, threshold), "a long, b long"))

    merged = classes.where("root <> node")
    return sampled.select("doc_id", "node").join(merged, "node", "left").select("doc_id", "node", F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, words: int = WORDS) -> DataFrame:
    """The near-duplicate class of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Two texts are
    linked when the TF-IDF weighted Jaccard similarity of their ``words``-word
    shingles reaches ``threshold``; classes are what links connect.  Equal
    texts (by 64-bit hash) are one class, as are all texts without words, null
    among them.  A text shorter than a shingle is one shingle.  An empty table
    gives an empty result.

    Returns ``doc_id``, ``class_id`` (the class's smallest doc_id), ``class_size``
    in rows, and ``kept``, true for rows of the smallest id.
    """
    placed = _placed(docs, threshold, words)
    sizes = placed.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(stored(sizes, "class-sizes"), "root").select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate class, all columns as they were."""
    rows = _placed(docs, threshold, WORDS).groupBy("doc_id", F.col("node").alias("digest")).agg(
        F.first("root").alias("root"), (F.count("*") > 1).alias("repeats"))
    first = F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "digest", "repeats"))
    ids = stored(rows.groupBy("root").agg(first.alias("first")).select("first.*"), "near-duplicates")
    return rows_with_ids(docs, ids, F.xxhash64(F.coalesce("text", F.lit(""))))
