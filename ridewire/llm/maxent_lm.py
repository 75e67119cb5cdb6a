"""A hashed maximum-entropy language model with a class-factored softmax.

A word's probability is that of its class given the words before it, times
that of its place in the class.  Classes come from word endings; a class has a
place for each of its commonest words and one for all the rest, within which
corpus counts decide.  Features are the previous word, the pair of previous
words and the word before last, each hashed as it is spelled into one table
that grows with the corpus, and the previous word's class and place, which
also tell something about words not seen before.

The corpus is encoded once, in chunks with a dictionary each.  Counts are
joined to the dictionaries, not to the running text, so a common word costs
one row per chunk.  Training starts from word frequencies; tasks update their
own copy of the weights and the copies are averaged, weighted by tokens.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.common import fold, python_ready, stored
from ridewire.llm.shingles import mix

END = b""  # the token after a text's last word; no word is empty
CHUNK_BYTES = 12 << 20
CLASSES = PLACES = 32
HASHED = 128  # rows of the hashed table, times the cube root of the training tokens: 0.5 GB for 25 trillion
SMOOTH = 0.1
TRAIN_TOKENS = 4_000_000  # per task and round, about
BATCH = 16_384
ONES = np.ones(CLASSES, np.float32)

CHUNKS = "chunk long, words array<string>, classes binary, learned array<int>, doc_ids array<long>, held array<boolean>, sizes array<int>, codes binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts as codes of a dictionary that each chunk brings along."""
    chunk = TaskContext.get().partitionId() << 32

    def fresh():
        return defaultdict(count().__next__), [], [], []

    def packed() -> pa.RecordBatch:
        nonlocal chunk
        chunk += 1
        train = [c for c, h in zip(codes, held) if not h]
        learned = np.bincount(np.concatenate(train), minlength=len(words)) if train else np.zeros(len(words), np.int64)
        classes = bytes(map(word_class, words))
        columns = [[chunk - 1], [list(words)], [classes], [learned.astype(np.int32)], [doc_ids], [held], [[len(c) for c in codes]],
                   [np.concatenate(codes).tobytes()]]
        kinds = [pa.int64(), pa.list_(pa.binary()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.bool_()),
                 pa.list_(pa.int32()), pa.binary()]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        arrays[1] = arrays[1].cast(pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in CHUNKS.split(", ")])

    words, doc_ids, held, codes = fresh()
    size = 0
    for batch in batches:
        for doc_id, text, is_held in zip(*(c.to_pylist() for c in batch.columns)):
            # bytes change case and split at ASCII characters only
            tokens = text.lower().split()
            tokens.append(END)
            codes.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
            doc_ids.append(doc_id)
            held.append(is_held)
            size += len(text) + 1
            if size > CHUNK_BYTES:
                yield packed()
                words, doc_ids, held, codes = fresh()
                size = 0
    if codes:
        yield packed()


def word_class(word: bytes) -> int:
    """Class of a word by its last two bytes before closing punctuation."""
    end = word.rstrip(b".,;:!?")[-2:]
    return (end[-1] * 7 + end[0] * 3) % CLASSES if end else 0


class Weights:
    """Tables of the model: class scores per context, place scores per context and class."""

    KNOWN, PLACED = CLASSES * PLACES, CLASSES * PLACES * CLASSES

    def __init__(self, flat: np.ndarray, class_bias: np.ndarray, place_bias: np.ndarray):
        self.flat, self.class_bias, self.place_bias = flat, class_bias, place_bias
        self.tables = self.split(flat)

    @classmethod
    def empty(cls, tokens: int) -> np.ndarray:
        """Weights for a corpus of that many training tokens."""
        rows = 1 << max(12, math.ceil(math.log2(HASHED * max(1, tokens) ** (1 / 3))))
        return np.zeros((cls.KNOWN + rows) * CLASSES + cls.PLACED * PLACES, np.float32)

    @classmethod
    def split(cls, flat: np.ndarray) -> list[np.ndarray]:
        """The table of each feature; three of them share the hashed one."""
        known, hashed, placed = np.split(flat, [cls.KNOWN * CLASSES, len(flat) - cls.PLACED * PLACES])
        hashed = hashed.reshape(-1, CLASSES)
        return [known.reshape(-1, CLASSES), hashed, hashed, hashed, placed.reshape(-1, PLACES)]

    def contexts(self, symbols: np.ndarray, hashes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Rows of the tables for every token; a text starts as if after an end."""
        starts = np.concatenate([[0], ends[:-1] + 1])

        def shifted(values: np.ndarray) -> np.ndarray:
            out = np.roll(values, 1)
            out[starts] = values[ends[0]]
            return out

        before, word = shifted(symbols), shifted(hashes)
        earlier = shifted(word)
        rows = len(self.tables[1]) - 1
        hashed = [(mix(h) & np.uint64(rows)).astype(np.int64) for h in (word, word * np.uint64(3) + (earlier << np.uint64(32)), ~earlier)]
        return [before, *hashed, before * CLASSES + symbols // PLACES]

    def probabilities(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Distributions over classes, and over the places of each token's own class."""
        by_class, *hashed, by_place = (t.take(c, axis=0) for t, c in zip(self.tables, contexts))
        for scores in hashed:
            by_class += scores
        by_class += self.class_bias
        by_place += self.place_bias.take(symbols // PLACES, axis=0)
        for scores in (by_class, by_place):
            np.exp(scores, out=scores)
            scores /= (scores @ ONES)[:, None]
        return by_class, by_place

    def learn(self, symbols: np.ndarray, contexts: list[np.ndarray], squares: list[np.ndarray], rate: float = 0.3) -> None:
        """One step of adaptive gradient descent on a batch of tokens."""
        by_class, by_place = self.probabilities(symbols, contexts)
        rows = np.arange(len(symbols))
        by_class[rows, symbols // PLACES] -= 1
        by_place[rows, symbols % PLACES] -= 1
        for table, square, context, slopes in zip(self.tables, squares, contexts, [by_class] * 4 + [by_place]):
            order = np.argsort(context.astype(np.uint32))
            context = context[order]
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
            sums, seen = np.add.reduceat(slopes.take(order, axis=0), first, axis=0), context[first]
            square[seen] += sums * sums
            table[seen] -= rate * sums / np.sqrt(square[seen])


def _symbols(words: list[str], classes: bytes, places: dict[str, int]) -> np.ndarray:
    """Class and place of every dictionary word as one number."""
    placed = np.fromiter(map(places.get, words, repeat(0)), np.int64, len(words))
    return np.where(placed > 0, placed, np.frombuffer(classes, np.uint8).astype(np.int64) * PLACES)


def _hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((crc32(w.encode()) for w in words), np.uint64, len(words))


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Rows as Python values, one at a time: a chunk's dictionary alone takes tens of megabytes."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield [column[row].as_py() for column in batch.columns]


def _train(start, places):
    """Update a copy of the weights on every chunk of a task; give back the change, times tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(start.value[0].copy(), *start.value[1:])
        squares = Weights.split(np.ones_like(weights.flat))
        total = 0
        for words, classes, held, sizes, codes in _one_by_one(batches):
            use = np.repeat(~np.array(held, bool), sizes)
            if not use.any():
                continue
            used = np.frombuffer(codes, np.int32)[use]
            symbols = _symbols(words, classes, places.value)[used]
            ends = np.cumsum(np.array(sizes)[~np.array(held, bool)]) - 1
            contexts = weights.contexts(symbols, _hashes(words)[used], ends)
            for at in range(0, len(symbols), BATCH):
                weights.learn(symbols[at:at + BATCH], [c[at:at + BATCH] for c in contexts], squares)
            total += len(symbols)
        if total:
            change = np.array_split((weights.flat - start.value[0]).astype(np.float16), 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(64), pa.int32()), pa.array([total] * 64, pa.int64()), pa.array([c.tobytes() for c in change])],
                names=["block", "tokens", "change"])

    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of each weight over the tasks that changed it, so rare contexts count in full."""
    sums: dict[int, list] = {}
    for batch in batches:
        for block, tokens, change in zip(*(c.to_pylist() for c in batch.columns)):
            change = np.frombuffer(change, np.float16).astype(np.float64)
            own = sums.setdefault(block, [0.0, 0.0])
            own[0] = own[0] + tokens * (change != 0)
            own[1] = own[1] + tokens * change
    means = [(x / np.maximum(n, 1)).astype(np.float32).tobytes() for n, x in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], names=["block", "change"])


def _class_totals(places):
    """Of each class: tokens, distinct words and words seen once, places apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, CLASSES), np.int64)
        for batch in batches:
            counts = np.array(batch.column(1), np.int64)
            words = batch.column(0).to_pylist()
            symbols = _symbols(words, bytes(word_class(w.encode()) for w in words), places.value)
            rest = symbols % PLACES == 0
            for row, weights in zip(totals, (counts, counts == 1)):
                row += np.bincount(symbols[rest] // PLACES, weights[rest], CLASSES).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), *map(pa.array, totals)], names=["class", "tokens", "once"])

    return run


def _score(weights, places, totals: np.ndarray, train_tokens: int, distinct: int):
    def run(key: tuple, chunk: pa.Table, counts: pa.Table) -> pa.Table:
        words, classes, doc_ids, held, sizes, codes = (
            chunk.column(n)[0].as_py() for n in ("words", "classes", "doc_ids", "held", "sizes", "codes"))
        codes = np.frombuffer(codes, np.int32)
        seen = np.zeros(len(words), np.int64)
        seen[counts.column("code").to_numpy()] = counts.column("total").to_numpy()
        base = np.log10((seen + SMOOTH) / (train_tokens + SMOOTH * (distinct + 1)))
        # within the rest of a class, words seen once tell how likely an unseen word is
        symbol = _symbols(words, classes, places.value)
        tokens, once = totals[:, symbol // PLACES]
        unseen = np.clip((once + 0.5) / (tokens + 1.0), 1e-6, 0.999)
        inner = np.where(seen > 0, (1 - unseen) * seen / np.maximum(tokens, 1), unseen)
        inner = np.where(symbol % PLACES > 0, 0.0, np.log10(np.maximum(inner, 1e-300)))
        model = Weights(*weights.value)
        ends = np.cumsum(sizes) - 1
        symbols = symbol[codes]
        contexts = model.contexts(symbols, _hashes(words)[codes], ends)
        score = inner[codes]
        for at in range(0, len(codes), BATCH):
            part = symbols[at:at + BATCH]
            by_class, by_place = model.probabilities(part, [c[at:at + BATCH] for c in contexts])
            rows = np.arange(len(part))
            score[at:at + BATCH] += np.log10(by_class[rows, part // PLACES] * by_place[rows, part % PLACES] + 1e-30)
        starts = ends + 1 - np.array(sizes)
        return pa.table({
            "doc_id": pa.array(doc_ids, pa.int64()), "held_out": held, "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": np.add.reduceat((seen > 0)[codes].astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), train_tokens, np.int64),
            "base_score": np.add.reduceat(base[codes], starts), "score": np.add.reduceat(score, starts)})

    return run


def language_scores(docs: DataFrame, folds: int = 10, held: int = 0, rounds: int = 2) -> DataFrame:
    """Log10 probability of every text, learned from all documents outside one fold.

    Takes ``doc_id`` and ``text``; other columns are ignored.  A-Z count as
    lower-case; words are separated by ASCII white space and every text ends
    with one more token.  Null text is empty.  Repeated rows are learned from
    and scored as often as they occur; rows with a null id are held out.
    An empty table gives an empty result.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (from smoothed word counts
    alone) and ``score`` (the model's).
    """
    spark = python_ready(docs).sparkSession
    is_held = F.coalesce(fold("doc_id", folds) == held, F.lit(True))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary"), is_held)
    chunks = stored(texts.mapInArrow(_encode, CHUNKS), "encoded-text", rows_per_file=1)

    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "learned")).alias("code", "entry"))
    listed = listed.select("chunk", "code", F.col("entry.words").alias("word"), F.col("entry.learned").alias("n"))
    same = Window.partitionBy("word")
    first = F.row_number().over(same.orderBy("chunk")) == 1
    counted = listed.select("chunk", "code", F.sum("n").over(same).alias("total"), F.when(first, F.col("word")).alias("word"))
    counted = stored(counted, "word-counts")
    heads = counted.where("word is not null and total > 0").select("word", "total")
    train_tokens, distinct = heads.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count("*")).first()

    # the commonest words get places; END always has one
    places = {"": 1}
    taken = {0: 1}
    common = heads.where(F.col("word") != "").orderBy(F.desc("total"), "word").limit(4 * CLASSES * PLACES).collect()
    place_counts = np.ones((CLASSES, PLACES))
    for row in common:
        own = word_class(row.word.encode())
        if taken.get(own, 0) < PLACES - 1:
            taken[own] = taken.get(own, 0) + 1
            places[row.word] = own * PLACES + taken[own]
            place_counts[own, taken[own]] += row.total
    place_counts[0, 1] += sum(r.total for r in heads.where(F.col("word") == "").collect())
    known = spark.sparkContext.broadcast(places)
    totals = np.zeros((2, CLASSES))
    sums = heads.mapInArrow(_class_totals(known), "class int, tokens long, once long").groupBy("class").agg(F.sum("tokens"), F.sum("once"))
    for number, tokens, once in sums.collect():
        totals[:, number] = tokens, once
    place_counts[:, 0] += totals[0]

    class_bias = np.log(place_counts.sum(axis=1) / place_counts.sum()).astype(np.float32)
    place_bias = np.log(place_counts / place_counts.sum(axis=1, keepdims=True)).astype(np.float32)
    flat = Weights.empty(train_tokens)
    tasks = max(1, math.ceil(train_tokens / rounds / TRAIN_TOKENS))
    for turn in range(rounds):
        start = spark.sparkContext.broadcast((flat, class_bias, place_bias))
        own = chunks.where(F.pmod(F.xxhash64("chunk"), F.lit(rounds)) == turn).select("words", "classes", "held", "sizes", "codes")
        changes = own.coalesce(tasks).mapInArrow(_train(start, known), "block int, tokens long, change binary")
        blocks = changes.repartition("block").mapInArrow(_average, "block int, change binary").collect()
        if blocks:
            flat = flat + np.concatenate([np.frombuffer(b.change, np.float32) for b in sorted(blocks, key=lambda b: b.block)])

    final = spark.sparkContext.broadcast((flat, class_bias, place_bias))
    scored = chunks.groupBy("chunk").cogroup(counted.select("chunk", "code", "total").groupBy("chunk"))
    return scored.applyInArrow(_score(final, known, totals, train_tokens, distinct), SCORES)
