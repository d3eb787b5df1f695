"""Removing byte strings that occur more than once anywhere in a corpus.

Texts are cut into paths of 200-byte windows that share an anchor, and equal
windows have equal anchors. Paths that are equal in full are merged with their
number. The different paths of an anchor go to one task, which builds a suffix
array over their bytes by two-stage sorting; neighbours in it with a common
prefix of 200 bytes are repeats. An anchor with very many different paths, as
around a line that a large part of the corpus has, would not fit one task: its
paths are cut into short ones and counted by hash, and single windows are only
counted where such a short path occurs once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.repeats import covered, find_paths, merge_windows, span_rows, split_paths, window_rows, with_lists, with_spans
from tarmac.llm.store import keep
from tarmac.llm.suffix_array import share_prefix, suffix_array
from tarmac.llm.text import Block, byte_codes, map_blocks
from tarmac.sources.tables import read_table

#: Bytes of the short strings that serve as anchors.
ANCHOR_BYTES = 32
#: Different paths of one anchor up to which a suffix array compares them.
MOST_PATHS = 500
#: Bytes that one suffix array covers, about.
ARRAY_BYTES = 512 * 1024


def _bytes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return byte_codes(block), block.offsets


def _pieces(docs: DataFrame, length: int, paths: DataFrame) -> DataFrame:
    """The bytes of stored ``paths``: anchor, doc_id, start, more, n and piece."""

    def cut(block: Block) -> pa.RecordBatch:
        lists = block.column("pieces")
        flat = lists.flatten()
        text = np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
        start, more = flat.field(1).to_numpy().astype(np.int64), flat.field(2).to_numpy()
        first = block.offsets[text] + start
        piece = [block.data[a:b].tobytes() for a, b in zip(first.tolist(), (first + more + length).tolist())]
        return pa.RecordBatch.from_arrays(
            [flat.field(0), block.column("doc_id").take(pa.array(text)), flat.field(1), flat.field(2), flat.field(3),
             pa.array(piece, pa.binary())], ["anchor", "doc_id", "start", "more", "n", "piece"])

    return with_lists(docs, paths.select("doc_id", F.struct("anchor", "start", "more", "n").alias("item")), "pieces").mapInArrow(
        map_blocks(cut), "anchor bigint, doc_id bigint, start int, more int, n bigint, piece binary")


def _repeats_in_arrays(length: int):
    """For rows in order of anchor: the windows of single paths that also start in another path."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        pieces = rows["piece"].combine_chunks()
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        ends = np.cumsum(pa.compute.binary_length(pieces).to_numpy())
        windows = np.zeros(len(data), dtype=bool)
        more = rows["more"].to_numpy().astype(np.int64)
        first = ends - more - length
        at = np.repeat(first, more + 1) + np.arange((more + 1).sum()) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
        windows[at] = True
        order = suffix_array(data, length, windows)
        order = order[windows[order]]
        equal = share_prefix(data, order[:-1], order[1:], length)
        found = np.sort(order[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])])
        row = np.searchsorted(ends, found, side="right")
        single = rows["n"].to_numpy()[row] == 1
        found, row = found[single], row[single]
        return span_rows(rows["doc_id"].combine_chunks().take(pa.array(row)), row,
                         rows["start"].to_numpy()[row] + found - first[row], length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch["anchor"].to_numpy()
            cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            sizes = np.cumsum(pa.compute.binary_length(batch["piece"]).to_numpy())
            if held and held[-1]["anchor"][-1].as_py() != anchors[0] and sum(b.nbytes for b in held) > ARRAY_BYTES:
                yield search(pa.Table.from_batches(held))
                held = []
            begin = 0
            for cut in cuts:
                if sizes[cut - 1] - (sizes[begin - 1] if begin else 0) > ARRAY_BYTES:
                    yield search(pa.Table.from_batches([*held, batch.slice(begin, cut - begin)]))
                    held, begin = [], cut
            held.append(batch.slice(begin))
        if held:
            yield search(pa.Table.from_batches(held))

    return run


def _spans(paths: DataFrame, length: int) -> DataFrame:
    return paths.select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("more") + length).alias("end"))


def _shared_paths(paths: DataFrame) -> DataFrame:
    """The paths that may hold repeats, with ``n``, how often a path occurs, in one shuffle.

    Where an anchor has different ``paths`` and one of them occurs once, the first
    occurrence of each names its ``anchor``; elsewhere that is null.
    """
    same_anchor, same_path = Window.partitionBy("anchor"), Window.partitionBy("anchor", "path")
    found = paths.withColumn("paths", F.count("*").over(same_anchor)).where("paths > 1")
    found = found.select("anchor", "doc_id", "start", "more", F.count("*").over(same_path).alias("n"),
                         (F.row_number().over(same_path.orderBy("doc_id", "start")) == 1).alias("leads"))
    found = found.select("*", F.count_if("leads").over(same_anchor).alias("paths"), F.min("n").over(same_anchor).alias("least"))
    compared = F.col("leads") & (F.col("paths") > 1) & (F.col("least") == 1)
    return found.select(F.when(compared, F.col("anchor")).alias("anchor"), "doc_id", "start", "more", "n", "paths")


def repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Spans of bytes (doc_id, first, end) made of windows that start more than once in the corpus."""
    docs = docs.where("doc_id IS NOT NULL")
    paths = find_paths(docs, _bytes, length, ANCHOR_BYTES, (length - ANCHOR_BYTES) // 2)
    shared = keep(_shared_paths(paths), "shared-paths")
    whole = _spans(shared.where("n > 1"), length)
    different = shared.where("anchor IS NOT NULL")
    few = _pieces(docs, length, different.where(F.col("paths") <= MOST_PATHS))
    sorted_ = (few.repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_repeats_in_arrays(length), "doc_id bigint, first int, end int"))
    hot = keep(split_paths(docs, _bytes, length, different.where(F.col("paths") > MOST_PATHS)), "hot-paths")
    held = keep(hot.groupBy("anchor", "path").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "path"), "held-paths")
    rest = keep(hot.join(held, ["anchor", "path"], "left_anti"), "single-paths")
    many = keep(window_rows(docs, _bytes, length, rest), "windows")
    # A single path may share windows with paths of which there are several: one of each is enough to tell.
    one = keep(hot.join(held, ["anchor", "path"], "left_semi").groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "start", "more")).alias("one"))
               .select("anchor", "one.*"), "held-samples")
    counted = keep(many.unionByName(window_rows(docs, _bytes, length, one)).groupBy("anchor", "window").agg(F.count("*").alias("n"))
                   .where("n > 1").select("anchor", "window"), "counted-windows")
    return (whole.unionByName(sorted_).unionByName(_spans(hot.join(held, ["anchor", "path"], "left_semi"), length))
            .unionByName(merge_windows(many.join(counted, ["anchor", "window"], "left_semi"), length)))


def drop_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Documents without the byte strings that occur more than once.

    A byte of a text's UTF-8 form goes if it lies in a string of ``length``
    bytes that also starts anywhere else, in the same document or another;
    strings may overlap and are judged on the given texts. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the bytes that
    stay, which may end within a character. Null texts count as empty; rows
    without doc_id are left out; a doc_id must not repeat. Other columns are
    ignored.
    """

    def cut(block: Block) -> pa.RecordBatch:
        counts = np.diff(block.offsets)
        gone = covered(block, counts)
        totals = np.concatenate([[0], np.cumsum(gone)])[block.offsets]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = block.offsets[:-1][counts > 0]
        begins[inner] = gone[inner]
        spans = np.concatenate([[0], np.cumsum(begins)])[block.offsets]
        left, ends = block.data[~gone], block.offsets - totals
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(left)])
        return pa.record_batch({"doc_id": block.column("doc_id"), "n_bytes": counts, "n_removed": np.diff(totals),
                                "n_spans": np.diff(spans), "kept": kept.cast(pa.binary())})

    return with_spans(docs.where("doc_id IS NOT NULL"), repeated_strings(docs, length)).mapInArrow(
        map_blocks(cut), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of every row of ``documents``."""
    return drop_repeated_strings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
