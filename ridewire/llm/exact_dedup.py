"""Exact duplicate removal with radix tries over whole texts.

Texts are equal when their UTF-8 bytes are.  Each scan task first inserts its
texts into a compressed radix trie, so a text copied a billion times leaves a
task once.  The distinct texts are then dealt by length and content hash to
owner tries, whose terminal nodes hold the surviving document, the number of
copies and the scan-side groups that contributed.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.llm.common import python_ready, rows_with_ids, stored

NO_ID = -(2**63)  # stands for a null doc_id, which loses to every real id
TRIE_BYTES = 64 << 20

LOCAL_SCHEMA = "doc_id long, text_sha256 string, local_group long, leads boolean, copies long, text binary"
OWNER_SCHEMA = "local_group long, winner long, keep_id long, group_size long"


class RadixTrie:
    """Byte strings in a compressed trie; each terminal node holds a value.

    A node is ``[label, children by first byte, value]``.  ``merge(old, new)``
    combines the values of equal keys.  With ``spill`` on, the heaviest
    first-byte subtree moves to a temporary file whenever the labels exceed
    ``budget`` bytes; ``items`` reads each file back into a trie of its own.
    """

    def __init__(self, merge, budget: int = TRIE_BYTES, spill: bool = True):
        self.merge, self.budget, self.spill = merge, budget, spill
        self.root = [b"", {}, None]
        self.weight: dict[int, int] = {}
        self.files: dict[int, object] = {}
        self.size = 0

    def insert(self, key: bytes, value) -> None:
        if key and key[0] in self.files:
            pickle.dump((key[1:], value), self.files[key[0]])
            return
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                node[1][key[at]] = [key[at:], {}, value]
                self._grown(key, len(key) - at)
                return
            label = child[0]
            if not key.startswith(label, at):
                shared = len(commonprefix([label, key[at:at + len(label)]]))
                upper = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                node[1][key[at]] = child = upper
            at += len(child[0])
            node = child
        node[2] = value if node[2] is None else self.merge(node[2], value)

    def _grown(self, key: bytes, added: int) -> None:
        self.size += added + 200
        self.weight[key[0]] = self.weight.get(key[0], 0) + added + 200
        if self.spill and self.size > self.budget and len(self.weight) + len(self.files) > 0:
            first = max(self.weight, key=self.weight.get)
            self.size -= self.weight.pop(first)
            out = self.files[first] = tempfile.TemporaryFile()
            for rest, value in self._walk(self.root[1].pop(first)):
                pickle.dump((rest[1:], value), out)

    @staticmethod
    def _walk(top: list) -> Iterator[tuple[bytes, object]]:
        stack = [(b"", top)]
        while stack:
            prefix, (label, children, value) = stack.pop()
            prefix += label
            if value is not None:
                yield prefix, value
            stack.extend((prefix, child) for child in children.values())

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Every key with its merged value, without spilled subtrees."""
        return self._walk(self.root)

    def values(self) -> Iterator:
        """The merged value of every key, spilled subtrees included."""
        yield from (value for _, value in self._walk(self.root))
        self.root = None
        waiting = list(self.files.values())
        while waiting:
            part = RadixTrie(self.merge, self.budget)
            with waiting.pop() as file:
                # what all keys begin with is left out, so that they part at their first byte
                shared = _shared_length(key for key, _ in _pickled(file))
                for key, value in _pickled(file):
                    part.insert(key[shared:], value)
            yield from (value for _, value in part.items())
            waiting.extend(part.files.values())


def _pickled(file) -> Iterator:
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _shared_length(keys: Iterator[bytes]) -> int:
    """How many bytes all keys begin with."""
    shared = next(keys, b"")
    for key in keys:
        if not key.startswith(shared):
            shared = commonprefix([shared, key])
    return len(shared)


def _merge_rows(old, new):
    """Rows of one text within a scan task: [winning id and row, all rows]."""
    old[1].extend(new[1])
    old[0] = max(old[0], new[0])
    return old


def _group_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group equal texts within a scan task; only one row of a group keeps its text."""
    context = TaskContext.get()
    group = context.partitionId() << 36
    schema = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("local_group", pa.int64()),
                        ("leads", pa.bool_()), ("copies", pa.int64()), ("text", pa.binary())])

    def flush(trie: RadixTrie, ids: list) -> Iterator[pa.RecordBatch]:
        nonlocal group
        rows: list[tuple] = []
        held = 0
        for text, ((_, minus_lead), members) in trie.items():
            digest = hashlib.sha256(text).hexdigest()
            for i in members:
                leads = i == -minus_lead
                rows.append((ids[i], digest, group, leads, len(members) if leads else None, text if leads else None))
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            group += 1
            held += len(text)
            if held > 8 << 20 and rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    trie, ids = RadixTrie(_merge_rows, spill=False), []
    for batch in batches:
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns[:2])):
            row = len(ids)
            ids.append(doc_id)
            # -row: of rows with one id, the first leads
            trie.insert(text or b"", [(NO_ID if doc_id is None else doc_id, -row), array("q", [row])])
            if trie.size > TRIE_BYTES // 2 or len(ids) >= 1_000_000:
                yield from flush(trie, ids)
                trie, ids = RadixTrie(_merge_rows, spill=False), []
    yield from flush(trie, ids)


def _merge_groups(old, new):
    """Scan-side groups of one text: [(id, -group) that wins, copies, all groups]."""
    return [max(old[0], new[0]), old[1] + new[1], old[2] + new[2]]


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the scan-side groups of each text in an owner trie."""
    trie = RadixTrie(_merge_groups)
    for batch in batches:
        for doc_id, group, copies, text in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(text, [(NO_ID if doc_id is None else doc_id, -group), copies, array("q", [group])])
    names = ["local_group", "winner", "keep_id", "group_size"]
    out: list[tuple] = []
    for (keep, winner), copies, groups in trie.values():
        out.extend((g, -winner, None if keep == NO_ID else keep, copies) for g in groups)
        if len(out) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays among those of equal text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null text counts
    as empty.  Of equal texts the largest doc_id stays; a null id loses to any
    other, and of repeated rows with one id exactly one has ``kept`` true.  An
    empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    texts = python_ready(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    local = stored(texts.mapInArrow(_group_locally, LOCAL_SCHEMA), "text-groups")
    owners = (
        local.where("leads").select("doc_id", "local_group", "copies", "text")
        .repartition(F.length("text"), F.xxhash64("text"))
        .mapInArrow(_own, OWNER_SCHEMA)
    )
    return local.select("doc_id", "text_sha256", "local_group", "leads").join(owners, "local_group").select(
        "doc_id", "keep_id", "group_size",
        (F.col("leads") & (F.col("local_group") == F.col("winner"))).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    found = stored(exact_duplicates(docs).select("doc_id", "kept", F.col("text_sha256").alias("digest")), "exact-duplicates")
    ids = found.groupBy("doc_id", "digest").agg(F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeats")).where("kept")
    return rows_with_ids(docs, ids, F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
