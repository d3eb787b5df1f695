"""Exact de-duplication of texts with radix tries.

Texts are equal when they match after every run of white space is replaced by
one space. Each distinct text is sent once per Arrow batch to the partition
that its length and content hash name. There the full byte strings go into
compressed radix tries, one per length, whose terminal nodes hold the smallest
doc_id and the number of copies. Documents then look up their owner by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.store import keep, pick_documents
from tarmac.llm.text import SPACES
from tarmac.sources.tables import read_table

#: Bytes of labels that a trie holds before its finished part is handed on.
TRIE_BYTES = 32 * 1024 * 1024


def normalise(text: bytes) -> bytes:
    """Replace each run of white space, also at the ends, by one space."""
    found = text.split()
    if not found:
        return b" " if text else b""
    return b" " * (text[0] in SPACES) + b" ".join(found) + b" " * (text[-1] in SPACES)


class RadixTrie:
    """Compressed trie over byte strings of one length; leaves hold [hash, id, copies]."""

    def __init__(self) -> None:
        self.root: list = [b"", {}, None]
        self.size = 0

    def insert(self, text: bytes, digest: bytes, doc_id: int, copies: int) -> None:
        node, at = self.root, 0
        while True:
            label = node[0]
            if not text.startswith(label, at):
                shared = _shared_prefix(label, text[at:at + len(label)])
                node[1], node[2] = {label[shared]: [label[shared:], node[1], node[2]]}, None
                node[0] = label[:shared]
            at += len(node[0])
            if at == len(text):
                break
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, [digest, doc_id, copies]]
                self.size += len(text) - at
                return
            node = child
        if node[2] is None:
            node[2] = [digest, doc_id, copies]
        else:
            node[2][1] = min(node[2][1], doc_id)
            node[2][2] += copies

    def leaves(self) -> Iterator[list]:
        stack = [self.root]
        while stack:
            _, children, leaf = stack.pop()
            if leaf is not None:
                yield leaf
            stack.extend(children.values())


def _shared_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct normalised text of a batch, with its smallest doc_id and copies."""
    for batch in batches:
        own: dict[bytes, list[int]] = {}
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
            entry = own.setdefault(normalise(text.as_py() or b""), [doc_id, 0])
            entry[0] = min(entry[0], doc_id)
            entry[1] += 1
        yield pa.record_batch({
            "length": pa.array([len(t) for t in own], pa.int64()),
            "digest": pa.array([hashlib.sha256(t).digest() for t in own], pa.binary()),
            "doc_id": pa.array([e[0] for e in own.values()], pa.int64()),
            "copies": pa.array([e[1] for e in own.values()], pa.int64()),
            "text": pa.array(list(own), pa.binary())})


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert texts, which come in order of length and hash, into tries.

    A text's copies follow one another, so between two hashes everything in the
    trie is final: a new length or a full trie hands it on and starts afresh.
    """

    def done() -> pa.RecordBatch:
        leaves = list(trie.leaves())
        return pa.record_batch({"digest": pa.array([x[0] for x in leaves], pa.binary()),
                                "keep_id": pa.array([x[1] for x in leaves], pa.int64()),
                                "group_size": pa.array([x[2] for x in leaves], pa.int64())})

    trie, before = RadixTrie(), (-1, b"")
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("length", "digest", "doc_id", "copies")]
        for length, digest, doc_id, copies, text in zip(*columns, batch["text"]):
            if (length, digest) != before and (length != before[0] and trie.size > TRIE_BYTES // 64 or trie.size > TRIE_BYTES):
                yield done()
                trie = RadixTrie()
            trie.insert(text.as_py(), digest, doc_id, copies)
            before = (length, digest)
    yield done()


def text_owners(docs: DataFrame) -> DataFrame:
    """Per distinct text: its SHA-256 ``digest``, the smallest doc_id as ``keep_id``, and ``group_size``."""
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        _texts, "length bigint, digest binary, doc_id bigint, copies bigint, text binary")
    return (texts.repartition("length", "digest").sortWithinPartitions("length", "digest")
            .mapInArrow(_owners, "digest binary, keep_id bigint, group_size bigint"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(normalise(t.as_py() or b"")).digest() for t in batch["text"].cast(pa.binary())]
        yield pa.record_batch({"doc_id": batch["doc_id"], "digest": pa.array(digests, pa.binary())})


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every document, the document that stands for its text.

    Returns doc_id, keep_id (smallest doc_id with an equal text), group_size,
    kept and text_sha256 of the normalised text. A null text counts as empty;
    rows without doc_id are left out; a row that is repeated with its doc_id
    counts each time and keeps its mark. Other columns of ``docs`` are ignored.
    """
    members = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        _digests, "doc_id bigint, digest binary")
    return members.join(text_owners(docs), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each distinct text, the one with the smallest doc_id, with all its columns.

    A row that is repeated with its doc_id stays once.
    """
    owners = keep(text_owners(docs).select(F.col("keep_id").alias("doc_id")), "text-owners")
    return pick_documents(docs, owners)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all rows of ``documents``."""
    return mark_copies(read_table(spark, root, "documents"))
