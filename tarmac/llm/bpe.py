"""Byte-pair encoding with a table of distinct words, and decoding.

Texts are cut into units at white space, where the tokenizer's own split never
joins anything, so a unit encodes alike wherever it stands. Each block of texts
lists its distinct units; equal units of all blocks meet by hash and are
encoded once. The ids return to the block and are joined to the texts by
position. Decoding joins ids to the pieces of the vocabulary.

Only packed columns of whole blocks move between tasks, never a row per word.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import Block, blocks, hash_runs, ragged, word_bounds
from tarmac.sources.tables import read_table

#: Bytes of text whose distinct words are listed together.
WORD_BLOCK_BYTES = 16 * 1024 * 1024
#: White space outside ASCII, as UTF-8.
WIDE_SPACE = regex.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def pack(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers, each byte position on its own."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def added_tokens(tokenizer: str) -> dict[str, int]:
    """Texts that a tokenizer (its JSON) reads as one token before it splits."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]}


def unit_bounds(block: Block, special: regex.Pattern | None) -> np.ndarray:
    """Offsets that cut every text of the block into units, without gaps.

    A unit is a word with the one blank before it, or the rest of the white
    space. A text with special tokens or wide white space, where this does not
    hold, is one unit.
    """
    data, n = block.data, len(block.data)
    starts, ends, _ = word_bounds(block)
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.offsets] = True
    inner = starts[~edge[starts]]
    cut = edge.copy()
    cut[ends] = True
    cut[inner[data[inner - 1] != 0x20]] = True
    cut[inner - 1] = True
    odd = {m.start() for m in WIDE_SPACE.finditer(data)} | ({m.start() for m in special.finditer(data)} if special else set())
    for i in np.unique(np.searchsorted(block.offsets, sorted(odd), side="right") - 1):
        first, last = block.offsets[i], block.offsets[i + 1]
        cut[first + 1:last] = False
    return np.flatnonzero(cut)


def _units(block: Block, special: regex.Pattern | None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Units of each text (as offsets), their codes, and the distinct units."""
    bounds = unit_bounds(block, special)
    units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1,
                                             [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(block.data)])
    coded = units.dictionary_encode()
    return np.searchsorted(bounds, block.offsets), coded.indices.to_numpy(), coded.dictionary


def _name(block: Block) -> int:
    """A block's name: its place in the table, so that equal blocks differ, with its doc_ids and text lengths."""
    rows = [np.asarray(block.column(c).to_numpy(zero_copy_only=False), np.int64).tobytes() for c in ("place", "doc_id")]
    return int.from_bytes(hashlib.blake2b(b"".join(rows) + block.offsets.tobytes(), digest_size=8).digest(), "big", signed=True)


def _hashes(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, offsets, data = distinct.buffers()
    offsets = np.frombuffer(offsets, np.int64)[:len(distinct) + 1]
    data = np.frombuffer(data, np.uint8)[:offsets[-1]]
    return hash_runs(data, offsets[:-1], offsets[1:]), offsets, data


def encode_texts(docs: DataFrame, tokenizer: str, buckets: int | None = None) -> DataFrame:
    """Encode every text, and decode the ids again.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer for the tokenizers
    library. Returns doc_id, ids (little-endian unsigned 32-bit numbers) and
    decoded (UTF-8). Null texts count as empty; rows without doc_id are left
    out; repeated rows and doc_ids get a row each; other columns are ignored.

    ``docs`` is read twice and must give the same rows in the same order, as
    stored tables do; otherwise the job stops with an error. ``buckets`` is the
    number of parts of the word table, by default the shuffle partitions.
    """
    spark = docs.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    special = added_tokens(tokenizer)
    pattern = regex.compile(b"|".join(regex.escape(t.encode()) for t in special)) if special else None
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text", F.monotonically_increasing_id().alias("place"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=WORD_BLOCK_BYTES):
            _, _, distinct = _units(block, pattern)
            if not len(distinct):
                continue
            hashes, offsets, data = _hashes(distinct)
            bucket = (hashes % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(ends)):
                own = order[ends[b]:ends[b + 1]]
                rows.append((int(b), pack(np.diff(own, prepend=0)), pack(offsets[own + 1] - offsets[own]),
                             zstandard.compress(ragged(offsets, data, own)[0].tobytes(), 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_name(block)] * len(rows), pa.int64())] + [pa.array(c) for c in zip(*rows)],
                ["block", "bucket", "places", "lengths", "words"])

    def encode_words(key: tuple, group: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        lengths = [unpack(x) for x in group["lengths"].to_pylist()]
        data = b"".join(zstandard.decompress(x) for x in group["words"].to_pylist())
        bounds = np.concatenate([[0], np.cumsum(np.concatenate(lengths), dtype=np.int64)])
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1,
                                                 [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        ids: list[int] = []
        ends = [0]
        distinct = coded.dictionary.cast(pa.large_string())
        for first in range(0, len(distinct), 10_000):
            for found in encoder.encode_batch_fast(distinct.slice(first, 10_000).to_pylist(), add_special_tokens=False):
                ids += found.ids
                ends.append(len(ids))
        flat, offsets, codes = np.array(ids, np.int32), np.array(ends), coded.indices.to_numpy()
        out, at = [], 0
        for n in map(len, lengths):
            own, sizes = ragged(offsets, flat, codes[at:at + n])
            out.append((pack(sizes), pack(own)))
            at += n
        return pa.table({"block": group["block"], "bucket": group["bucket"], "places": group["places"],
                         "lengths": pa.array([x[0] for x in out], pa.binary()), "words": pa.array([x[1] for x in out], pa.binary())})

    def list_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=WORD_BLOCK_BYTES):
            ends, codes, _ = _units(block, pattern)
            ids = block.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()
            yield pa.record_batch({"block": [_name(block)], "bucket": pa.array([-1], pa.int64()), "places": [ids],
                                   "lengths": [pack(np.diff(ends))], "words": [pack(codes)]})

    pieces, piece_ends = piece_table(tokenizer)

    def join_ids(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        parts = [r for r in rows if r["bucket"] >= 0]
        texts = [r for r in rows if r["bucket"] < 0]
        places = np.concatenate([np.cumsum(unpack(r["places"])) for r in parts] or [np.zeros(0, np.int64)])
        sizes = np.concatenate([unpack(r["lengths"]) for r in parts] or [np.zeros(0, np.int64)])
        flat = np.concatenate([unpack(r["words"]) for r in parts] or [np.zeros(0, np.int32)])
        begin = np.zeros(len(places) + 1, np.int64)
        np.cumsum(sizes, out=begin[1:])
        order = np.argsort(places)
        if not texts or not np.array_equal(places[order], np.arange(len(places))):
            raise RuntimeError("the texts of a block changed between two reads; store the table first")
        flat, sizes = ragged(begin, flat, order)
        begin = np.concatenate([[0], np.cumsum(sizes)])
        doc_ids, encoded, decoded = [], [], []
        for row in texts:
            doc_ids.append(np.frombuffer(row["places"], "<i8"))
            codes, at = unpack(row["words"]), 0
            for n in unpack(row["lengths"]):
                ids = ragged(begin, flat, codes[at:at + n])[0]
                encoded.append(ids.astype("<u4").tobytes())
                decoded.append(ragged(piece_ends, pieces, ids)[0].tobytes().decode("utf-8", "replace").encode())
                at += n
        return pa.table({"doc_id": np.concatenate(doc_ids), "ids": pa.array(encoded, pa.binary()),
                         "decoded": pa.array(decoded, pa.binary())})

    packed = "block bigint, bucket bigint, places binary, lengths binary, words binary"
    encoded = docs.mapInArrow(list_words, packed).groupBy("bucket").applyInArrow(encode_words, packed)
    return (docs.mapInArrow(list_texts, packed).unionByName(encoded)
            .groupBy("block").applyInArrow(join_ids, "doc_id bigint, ids binary, decoded binary"))


def piece_table(tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of every id's piece, back to back, with their offsets.

    Byte-level vocabularies write a byte as a printable character: itself where
    it is one, otherwise the next free character from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    found = {i: bytes(byte_of[c] for c in piece) for piece, i in vocabulary.items()}
    found |= {i: text.encode() for text, i in added_tokens(tokenizer).items()}
    table = [found.get(i, b"") for i in range(max(found) + 1)]
    return np.frombuffer(b"".join(table), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in table])])


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of ``documents``.

    ``folder`` holds the tokenizer file, by default the one that TOKENIZER_DIR names.
    """
    tokenizer = read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(read_table(spark, root, "documents"), tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
