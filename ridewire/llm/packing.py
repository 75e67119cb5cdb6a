"""Packing of tokenised documents into fixed-length training sequences.

All documents form one long token stream, cut every ``length`` tokens.  The
first pass tokenises each document and adds up tokens within its task; the
task totals, one number per task, become stream offsets; the second pass cuts
each document at the window bounds it crosses.  Only the last sequence is
shorter than the rest.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewire.llm.common import python_ready, stored

END_ID = 1
CACHED_WORDS = 150_000

TOKENS_SCHEMA = "doc_id long, task long, offset_in_task long, doc_tokens long, ids binary"
PIECES_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                 "sequence_id long, offset long, ids binary")

_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder(dict):
    """Token ids of words, encoding each distinct word once.

    For tokenizers that split at white space and drop it, a text's ids are its
    words' ids in a row.  Ids are kept as little-endian bytes, so a text's are
    a plain join.  Plain words skip normalisation and go straight to the merge
    model if the tokenizer lower-cases and separates punctuation, which is
    tried on a few words first.
    """

    # characters that str.split() treats as white space and tokenizers do not
    ODD_SPACES = "\x1c\x1d\x1e\x1f"
    MARKS = ".,!?;:%$#*&|"
    TRIED = ["Word", "été,", "Ab.,", "straße", "NAÏVE...", "x", "Hm!!", "ab%$#&*|", "ab;:?"]

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.code = "H" if self.kind == "<u2" else "I"
        self.merge = self.tokenizer.model.tokenize
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(0x80, 0x250)) if c.isalpha()}
        self.stems: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.plain = True
        self.plain = [self[w] for w in self.TRIED] == [self._whole(w) for w in self.TRIED]
        self.clear()

    def _whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        """Encode a new word; closing marks are tokens apart from the stem."""
        if word in self.older:
            ids = self[word] = self.older[word]
            return ids
        lower = word.lower()
        stem = lower.rstrip(self.MARKS)
        ids = self.stems.get(stem)
        if ids is None:
            if not stem.isalpha() or not self.plain:
                ids = self[word] = self._whole(word)
                return ids
            spelled = stem
            if not stem.isascii():
                if max(stem) >= "\u0250":
                    ids = self[word] = self._whole(word)
                    return ids
                spelled = stem.translate(self.spelling)
            ids = self.stems[stem] = array(self.code, [t.id for t in self.merge(spelled)]).tobytes()
        if stem != lower:
            end = lower[len(stem):]
            if end not in self.stems:
                self.stems[end] = self._whole(end)
            ids += self.stems[end]
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in self.ODD_SPACES):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def trim(self) -> None:
        """Once there are too many words, forget those not met since the last time."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(self.stems) > CACHED_WORDS:
            self.stems.clear()


def _encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so its words serve many tasks."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = f"{len(definition)}-{zlib.crc32(definition.encode())}"
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def _tokenize(definition, end_id: int):
    names = ["doc_id", "task", "offset_in_task", "doc_tokens", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.kind).tobytes()
        task, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [encoder.encode(text) + end for text in part.column(1).to_pylist()]
                encoder.trim()
                sizes = np.array([len(x) for x in ids], np.int64) // len(end)
                starts = offset + np.cumsum(sizes) - sizes
                offset += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(ids), task, np.int64)), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())], names=names)

    return run


def _cut(length: int, kind: str, with_ids: bool):
    names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, offset, total, data in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(data, kind).astype("<u4")
                start = 0
                while start < total:
                    sequence, place = divmod(offset + start, length)
                    size = min(length - place, total - start)
                    piece = ids[start:start + size].tobytes()
                    rows.append((doc_id, start, size, zlib.crc32(piece), total, sequence, place,
                                 piece if with_ids else None))
                    start += size
            if rows:
                kinds = [pa.int64()] * 7 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = END_ID,
                   with_ids: bool = True) -> DataFrame:
    """Cut all documents, joined end to end, into sequences of ``length`` tokens.

    ``tokenizer_json`` is the text of a tokenizer definition that splits words
    at white space.  Every document ends with ``end_id``, so null and empty
    texts are one token long.  Repeated rows are packed as often as they occur;
    other columns are ignored and an empty table gives no pieces.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and, if asked for, the ``ids`` in that form.
    """
    spark = python_ready(docs).sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json)
    kind = WordEncoder(tokenizer_json).kind
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    tokens = stored(texts.mapInArrow(_tokenize(definition, end_id), TOKENS_SCHEMA), "document-tokens")
    # one row per task of the first pass: its number of rows is that of input splits
    totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("task_offset"))
    placed = tokens.join(F.broadcast(offsets), "task").select(
        "doc_id", (F.col("task_offset") + F.col("offset_in_task")).alias("offset"), "doc_tokens", "ids")
    pieces = placed.mapInArrow(_cut(length, kind, with_ids), PIECES_SCHEMA)
    return pieces if with_ids else pieces.drop("ids")
