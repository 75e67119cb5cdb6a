"""Phrases whose words keep together, from suffix subtrees over word prefixes.

A phrase's count is the number of word positions whose suffix starts with it,
so all counts lie in a suffix tree of the corpus cut off after a few words.
That tree is never held as one.  Suffixes are divided by their first two words
into groups that fit a memory budget; a pair of words over the budget is
divided further by the third word.  Each group sorts its own suffixes, reads
the counts of its inner nodes from the totals of its leaves and knows nothing
of the other groups.

Two scans before that find which words and pairs are frequent enough.  They
leave a filter of fixed size, at which later suffixes stop.  The filter may
let a rare pair pass, which costs time, but never stops a frequent one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.common import python_ready, stored
from ridewire.llm.shingles import LOWER, mix, portions

NO_LANGUAGE = "und"
LONGEST = 4  # words in a phrase
FILTER_BITS = 1 << 26
BITS_A_BITMAP = 1 << 15  # as Spark's bitmap functions lay them out
BUCKETS = 1 << 16  # by which word pairs are put into groups
GROUP_SUFFIXES = 1_000_000
HELD_ROWS = 400_000  # rows a task holds before it adds up equal ones
PORTION_BYTES = 1 << 20

# bytes within words are 0, blanks between words 1, marks that end a piece 2
KIND = np.zeros(256, np.uint8)
KIND[[0x20, 0x09]] = 1
KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
BREAK = re.compile(rb"[.,;:!?\x0A-\x0D]")

_CODES = np.random.default_rng(7).integers(0, 2**64, (64, 256), np.uint64)
_PLACES = np.random.default_rng(8).integers(0, 2**64, LONGEST, np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """The words of several texts in a row: spelling, 64-bit hash and number of the piece."""

    spelling: pa.StringArray
    hashes: np.ndarray
    piece: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Lower-cased words of ``texts``, hashed by the code of each byte at its place in the word."""
    data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
    kind = KIND[data]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[inside]
    spelling = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    if not len(starts):
        return Words(spelling, np.zeros(0, np.uint64), starts)
    place = np.arange(len(letters)) - np.repeat(offsets[:-1], lengths)
    codes = _CODES[place & 63, letters] * (2 * (place >> 6) + 1).astype(np.uint64)
    hashes = mix(np.add.reduceat(codes, offsets[:-1])) | np.uint64(1)  # 0 stands for no word
    return Words(spelling, hashes, np.searchsorted(np.flatnonzero(kind == 2), starts))


def _parts(texts: list[str | None]) -> list[bytes]:
    """The texts as bytes, long ones cut at the ends of pieces."""
    parts = []
    for text in texts:
        text, start = (text or "").encode(), 0
        while len(text) - start > PORTION_BYTES and (end := BREAK.search(text, start + PORTION_BYTES)):
            parts.append(text[start:end.start()])
            start = end.end()
        parts.append(text[start:])
    return parts


def _language_code(lang: str) -> np.uint64:
    return split_words([b"_" + lang.encode()]).hashes[0]


def _pair_ids(words: Words, lang: str) -> np.ndarray:
    """An id of each word with its successor; 0 where a piece ends between them."""
    ids = mix(words.hashes[:-1] * _PLACES[0] + words.hashes[1:] * _PLACES[1] + _language_code(lang)) | np.uint64(1)
    return np.where(words.piece[:-1] == words.piece[1:], ids, np.uint64(0))


def _passes(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids % np.uint64(FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _added_up(tables: list[pa.Table]) -> pa.Table:
    """One row for each distinct row of ``tables``, with the sum of ``n``."""
    rows = pa.concat_tables(tables)
    keys = [c for c in rows.column_names if c != "n"]
    return rows.group_by(keys, use_threads=False).aggregate([("n", "sum")]).rename_columns([*keys, "n"])


def _scan(rows_of: Callable[[Words, str], pa.Table], out: Callable[[pa.Table], pa.Table] = lambda rows: rows):
    """Run ``rows_of`` over the words of a task's texts; equal rows leave the task once in a while as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            texts = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                parts = _parts(texts[langs == lang].tolist())
                for portion in portions(parts, PORTION_BYTES):
                    rows = rows_of(split_words(parts[portion]), lang)
                    held.append(rows)
                    size += len(rows)
                    if size > 2 * HELD_ROWS:
                        held = [_added_up(held)]
                        size = len(held[0])
                        if size > HELD_ROWS:
                            yield from out(held[0]).to_batches()
                            held, size = [], 0
        if held:
            yield from out(_added_up(held)).to_batches()

    return run


def _spelled(words: Words, lang: str) -> pa.Table:
    """Each word, and a row without a word for the language's total."""
    n = len(words.hashes)
    hashes = pa.array(np.append(words.hashes, np.uint64(0)).view(np.int64))
    spelling = pa.concat_arrays([words.spelling, pa.nulls(1, pa.string())])
    return _added_up([pa.table({"lang": pa.array([lang] * (n + 1)).dictionary_encode().cast(pa.string()),
                                "hash": hashes, "word": spelling, "n": np.append(np.ones(n, np.int64), n)})])


def _pairs(bits):
    def rows(words: Words, lang: str) -> pa.Table:
        common = _passes(bits.value, words.hashes)
        ids = _pair_ids(words, lang)[common[:-1] & common[1:]]
        ids, n = np.unique(ids[ids > 0], return_counts=True)
        return pa.table({"pair": ids.view(np.int64), "n": n.astype(np.int64)})

    return rows


class Groups(NamedTuple):
    """For each bucket of word pairs, its first group and the number of groups it is divided among."""

    first: np.ndarray
    parts: np.ndarray


def group_prefixes(sizes: np.ndarray, budget: int) -> Groups:
    """Put neighbouring buckets into one group as long as their sizes fit ``budget``; divide larger ones."""
    first, parts = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    group = held = 0
    for bucket in np.flatnonzero(sizes):
        size = int(sizes[bucket])
        if held and held + size > budget:
            group, held = group + 1, 0
        first[bucket], parts[bucket] = group, max(1, -(-size // budget))
        held += size
        if parts[bucket] > 1:
            group, held = group + int(parts[bucket]), 0
    return Groups(first, parts)


def _suffixes(bits, groups: Groups):
    """The suffix of each word position, up to four words as far as pairs of them are frequent."""
    def rows(words: Words, lang: str) -> pa.Table:
        pairs = _pair_ids(words, lang)
        linked = np.concatenate([(pairs > 0) & _passes(bits.value, pairs), np.zeros(LONGEST, bool)])
        at = np.flatnonzero(linked)
        hashes = np.concatenate([words.hashes, np.zeros(LONGEST, np.uint64)])
        columns, going = [hashes[at], hashes[at + 1]], np.ones(len(at), bool)
        for k in range(2, LONGEST):
            going = going & linked[at + k - 1]
            columns.append(np.where(going, hashes[at + k], np.uint64(0)))
        bucket = (pairs[at] >> np.uint64(48)).astype(np.int64)
        part = (mix(columns[2]) % groups.parts[bucket].astype(np.uint64)).astype(np.int64)
        table = {"part": groups.first[bucket] + part, "lang": pa.array([lang] * len(at), pa.string())}
        table |= {f"w{k}": c.view(np.int64) for k, c in enumerate(columns)}
        return _added_up([pa.table(table | {"n": np.ones(len(at), np.int64)})])

    return rows


def _packed(rows: pa.Table) -> pa.Table:
    """The suffixes of each group and language as one row of plain arrays."""
    rows = rows.sort_by([("part", "ascending"), ("lang", "ascending")])
    part, langs = rows["part"].to_numpy(), rows["lang"].combine_chunks().dictionary_encode()
    code = langs.indices.to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (code[1:] != code[:-1])])) if len(part) else []
    matrix = np.stack([rows[c].to_numpy() for c in (*(f"w{k}" for k in range(LONGEST)), "n")], axis=1)
    bounds = [*starts, len(part)]
    return pa.table({"part": part[starts] if len(part) else part, "lang": langs.dictionary.take(pa.array(code[starts])) if len(part) else rows["lang"],
                     "suffixes": pa.array([matrix[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})


def _subtree(least: int):
    """Counts of all phrases in one group's suffix subtree.

    Pairs leave whatever their count, since a pair's suffixes may lie in several groups.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x, np.int64).reshape(-1, LONGEST + 1) for x in table["suffixes"].to_pylist()])
        rows = rows[np.lexsort(rows[:, LONGEST - 1::-1].T)]
        new = np.zeros(len(rows), bool)
        new[:1] = True
        found, totals = [], []
        for depth in range(1, LONGEST + 1):
            new[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
            if depth == 1:
                continue
            nodes = np.flatnonzero(new)
            n = np.add.reduceat(rows[:, LONGEST], nodes)
            keep = (rows[nodes, depth - 1] != 0) & ((n >= least) | (depth == 2))
            phrases = rows[nodes[keep], :LONGEST].copy()
            phrases[:, depth:] = 0
            found.append(phrases)
            totals.append(n[keep])
        phrases = np.concatenate(found)
        return pa.table({"lang": pa.array([key[1].as_py()] * len(phrases), pa.string()),
                         **{f"w{k}": phrases[:, k] for k in range(LONGEST)}, "n": np.concatenate(totals)})

    return run


def _filter(ids: DataFrame, column: str):
    """A broadcast bitmap of ``FILTER_BITS`` bits, set where an id of ``ids`` falls."""
    # the hash is unsigned, the column is not: the low bits are the same
    place = F.col(column).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for bucket, part in maps.collect():
        bits[(bucket - 1) * BITS_A_BITMAP // 8:][:len(part)] = np.frombuffer(part, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits)


def _exact(c: Column | str) -> Column:
    """A count as a decimal, whose products do not overflow."""
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")


def _slices(words: str, shortest: int) -> Column:
    """All runs of neighbouring words shorter than the phrase and at least ``shortest`` long."""
    size = F.size(words)
    lengths = F.sequence(F.lit(shortest), size - 1)
    return F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice(words, start, n))))


def phrase_counts(docs: DataFrame, least: int = 30, budget: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Frequent words and frequent phrases of two to four words, per language.

    The first table has ``lang, hash, word, n`` and a row with a null word for
    the language's total; the second has ``lang, words`` (hashes) and ``n``.
    Both hold what occurs at least ``least`` times.
    """
    texts = python_ready(docs).select(F.col("text").cast("string").alias("text"),
                                      F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    counted = texts.mapInArrow(_scan(_spelled), "lang string, hash long, word string, n long")
    counted = counted.groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))
    words = stored(counted.where((F.col("n") >= least) | F.col("word").isNull()), "frequent-words", narrow=True)
    common = _filter(words.where(F.col("word").isNotNull()), "hash")

    pairs = texts.mapInArrow(_scan(_pairs(common)), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = stored(pairs.where(F.col("n") >= least), "frequent-pairs", narrow=True)
    linked = _filter(pairs, "pair")
    sizes = np.zeros(BUCKETS, np.int64)
    for bucket, n in pairs.groupBy(F.shiftrightunsigned("pair", 48)).agg(F.sum("n")).collect():
        sizes[bucket] = n

    packed = texts.mapInArrow(_scan(_suffixes(linked, group_prefixes(sizes, budget)), _packed), "part long, lang string, suffixes binary")
    places = [f"w{k}" for k in range(LONGEST)]
    nodes = packed.groupBy("part", "lang").applyInArrow(_subtree(least), "lang string, " + ", ".join(f"{w} long" for w in places) + ", n long")
    phrases = nodes.groupBy("lang", *places).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    phrases = phrases.select("lang", F.filter(F.array(*places), lambda w: w != 0).alias("words"), "n")
    return words, stored(phrases, "frequent-phrases", narrow=True)


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = 30, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most.

    Takes ``text`` and ``lang``; other columns are ignored.  A null text is
    empty, a null language is ``und``, repeated rows count each time.  Texts
    are lower-cased (A-Z) and cut at punctuation marks and line ends; phrases
    lie between cuts.  A phrase of two to four words with at least ``least``
    occurrences ``a`` is scored by its weakest cut into a first part with ``l``
    and a rest with ``r`` occurrences: ``2000000 * a / (l + r)``, rounded down.
    Phrases that occur at least four times in five within one longer phrase
    are left out.  An empty table gives an empty result.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the
    language's words; ties go to the more frequent, then the smaller phrase.
    """
    words, phrases = phrase_counts(docs, least, budget)
    spelled = words.where(F.col("word").isNotNull())
    counts = phrases.unionByName(spelled.select("lang", F.array("hash").alias("words"), "n"))

    inner = phrases.where(F.size("words") > 2).select("lang", F.explode(_slices("words", 2)).alias("words"), "n")
    inner = inner.groupBy("lang", "words").agg(F.max("n").alias("outer"))
    within = _exact("outer") * 100 >= _exact("n") * 80
    left = phrases.join(inner, ["lang", "words"], "left").where(F.col("outer").isNull() | ~within)

    cuts = left.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k")))
    cuts = cuts.withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("n").alias(n)), ["lang", part])
    score = F.call_function("div", _exact("a") * 2_000_000, _exact("l") + _exact("r"))
    weakest = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")

    # only phrases that can be among the first, ties included, are spelled out
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top)
    spread = best.select("*", F.posexplode("words").alias("at", "hash")).join(spelled.select("lang", "hash", "word"), ["lang", "hash"])
    best = spread.groupBy("lang", "words", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling"))
    best = best.withColumn("phrase", F.concat_ws(" ", "spelling.word"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.where(F.col("word").isNull()).select("lang", F.col("n").alias("total"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
