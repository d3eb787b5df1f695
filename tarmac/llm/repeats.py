"""Finding windows of consecutive items (words or bytes) that occur more than once.

Every window names an anchor, the smallest-hashed short run of items in it, so
equal windows have equal anchors. Neighbouring windows with the same anchor
form a path; a text has few paths compared with its windows. Paths that are
equal wherever their anchor occurs stay whole. Only where texts part ways, at
the ends of a repeat, are single windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.store import FEW_ROWS, keep
from tarmac.llm.text import Block, combine, map_blocks, signed, window_hashes, window_minima, windows_within

#: Codes of a block's items, and the offsets of each text's items.
Items = Callable[[Block], tuple[np.ndarray, np.ndarray]]

#: List entries up to which documents' lists of places are sent to every executor.
FEW_PLACES = 2_000_000
#: Cells of 64 bits that mark which documents may have a list.
MARKED_CELLS = 1 << 20


def find_paths(docs: DataFrame, items: Items, window: int, anchor: int, side: int = 0) -> DataFrame:
    """The paths of every text: anchor, path (hashes), doc_id, start and more.

    The path's windows start at the items ``start`` to ``start + more``. With
    ``side``, at most half of what a window holds besides its anchor, the hash in
    ``anchor`` also covers so many items before the anchor, or after it for windows
    that start later; texts that share an anchor by chance then part here already.
    """

    def paths(block: Block) -> pa.RecordBatch | None:
        codes, offsets = items(block)
        if len(codes) < window:
            return None
        short = window_hashes(codes, anchor)
        place = max(24, len(codes).bit_length())
        keys = short >> np.uint64(place) << np.uint64(place) | np.arange(len(short), dtype=np.uint64)
        named = (window_minima(keys, window - anchor + 1) & np.uint64((1 << place) - 1)).astype(np.int64)
        inside = windows_within(offsets, window, len(named))
        late = named - np.arange(len(named)) < side
        named[~inside] = -1
        edge = np.flatnonzero((named[1:] != named[:-1]) | (late[1:] != late[:-1])) + 1
        first = np.concatenate([[0], edge])
        last = np.concatenate([edge, [len(named)]]) - 1
        real = named[first] >= 0
        first, last = first[real], last[real]
        at = named[first]
        keys = window_hashes(codes, anchor + side)[np.where(late[first], at, at - side)] if side else short[at]
        whole = window_hashes(codes, window, salt=1)
        path = combine(whole[first], whole[last], (at - first).astype(np.uint64), (last - first).astype(np.uint64))
        text = np.searchsorted(offsets, first, side="right") - 1
        return pa.record_batch({
            "anchor": signed(keys), "path": signed(path), "doc_id": block.column("doc_id").take(pa.array(text)),
            "start": (first - offsets[text]).astype(np.int32), "more": (last - first).astype(np.int32)})

    return docs.select("doc_id", "text").mapInArrow(map_blocks(paths), "anchor bigint, path bigint, doc_id bigint, start int, more int")


def _listed(block: Block, hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every window of the paths listed in a block: list entry, text, start and hash."""
    lists = block.column("paths")
    flat = lists.flatten()
    text = np.repeat(np.arange(len(block)), lists.value_lengths().to_numpy())
    n = flat.field(2).to_numpy().astype(np.int64) + 1
    entry = np.repeat(np.arange(len(n)), n)
    start = flat.field(1).to_numpy()[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(n) - n, n)
    return entry, text[entry], start, hashes[offsets[text[entry]] + start]


def _with_paths(docs: DataFrame, paths: DataFrame) -> DataFrame:
    return with_lists(docs, paths.select("doc_id", F.struct("anchor", "start", "more").alias("item")), "paths")


def window_rows(docs: DataFrame, items: Items, window: int, paths: DataFrame) -> DataFrame:
    """A row for every window of the given stored ``paths``: anchor, window (hash), doc_id and start."""

    def rows(block: Block) -> pa.RecordBatch:
        codes, offsets = items(block)
        entry, text, start, own = _listed(block, window_hashes(codes, window, salt=1), offsets)
        return pa.record_batch({"anchor": block.column("paths").flatten().field(0).take(pa.array(entry)), "window": signed(own),
                                "doc_id": block.column("doc_id").take(pa.array(text)), "start": start.astype(np.int32)})

    return _with_paths(docs, paths).mapInArrow(map_blocks(rows), "anchor bigint, window bigint, doc_id bigint, start int")


def split_paths(docs: DataFrame, items: Items, window: int, paths: DataFrame, parts: int = 16) -> DataFrame:
    """The given stored ``paths`` in shorter ones of about ``parts`` windows, with the columns of :func:`find_paths`.

    A path is cut before windows with certain hashes, so where two texts agree in
    a stretch they also agree in the paths within it.
    """

    def rows(block: Block) -> pa.RecordBatch:
        codes, offsets = items(block)
        entry, text, start, own = _listed(block, window_hashes(codes, window, salt=1), offsets)
        cut = own % np.uint64(parts) == 0
        cut[:1] = True
        cut[1:] |= entry[1:] != entry[:-1]
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(own))[:len(first)] - 1
        return pa.record_batch({
            "anchor": block.column("paths").flatten().field(0).take(pa.array(entry[first])),
            "path": signed(combine(own[first], own[last], (last - first).astype(np.uint64))),
            "doc_id": block.column("doc_id").take(pa.array(text[first])), "start": start[first].astype(np.int32), "more": (last - first).astype(np.int32)})

    return _with_paths(docs, paths).mapInArrow(map_blocks(rows), "anchor bigint, path bigint, doc_id bigint, start int, more int")


def _join_lists(docs: DataFrame, lists: DataFrame, name: str, how: str) -> DataFrame:
    """``docs`` with column ``name`` of the stored ``lists``, which have a row per document.

    Lists that are too many for every executor are met by shuffling, and then only
    documents that may have one move. A table of marked cells tells these from the rest.
    """
    docs = docs.select("doc_id", "text")
    rows, places = lists.agg(F.count("*"), F.coalesce(F.sum(F.size(name)), F.lit(0))).first()
    if rows <= FEW_ROWS and places <= FEW_PLACES:
        return docs.join(F.broadcast(lists), "doc_id", how)
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(64 * MARKED_CELLS)).alias("spot")
    cell, bit = F.shiftright("spot", 6).alias("cell"), F.expr("shiftleft(1L, CAST(spot & 63 AS INT))")
    marks = keep(lists.select(spot).groupBy(cell).agg(F.bit_or(bit).alias("marks")), "marked-cells")
    marked = docs.select("*", spot).select("*", cell).join(F.broadcast(marks), "cell", "left")
    listed = F.coalesce(F.col("marks").bitwiseAND(bit) != 0, F.lit(False))
    met = marked.where(listed).select(docs.columns).join(lists, "doc_id", how)
    if how == "inner":
        return met
    return met.unionByName(marked.where(~listed).select(*docs.columns, F.lit(None).cast(lists.schema[name].dataType).alias(name)))


def with_lists(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """The ``docs`` that have ``item`` values in ``rows``, with the list of these as column ``name``."""
    return _join_lists(docs, keep(rows.groupBy("doc_id").agg(F.collect_list("item").alias(name)), name), name, "inner")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """All ``docs`` with the list of their ``spans`` (doc_id, first, end); spans that touch are joined."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["spans"]
            flat = lists.flatten()
            # Places of different documents are too far apart to touch.
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) << 32
            first, end = row + flat.field(0).to_numpy(), row + flat.field(1).to_numpy()
            order = np.argsort(first)
            first, end = first[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]])[:len(first)])
            first, end = first[new], end[np.append(new[1:], len(end))[:len(new)] - 1]
            joined = pa.StructArray.from_arrays([(x & 0xFFFFFFFF).astype(np.int32) for x in (first, end)], ["first", "end"])
            offsets = np.searchsorted(first >> 32, np.arange(len(lists) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, joined)], ["doc_id", "spans"])

    lists = (spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
             .mapInArrow(merge, "doc_id bigint, spans array<struct<first: int, end: int>>"))
    return _join_lists(docs, keep(lists, "spans"), "spans", "left")


def span_rows(doc_ids: pa.Array, group: np.ndarray, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """Spans (doc_id, first, end) of windows at ``starts``, which rise within a ``group``."""
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (group[1:] != group[:-1]) | (starts[1:] > starts[:-1] + window)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    return pa.record_batch({"doc_id": doc_ids.take(pa.array(first)), "first": starts[first].astype(np.int32),
                            "end": (starts[last] + window).astype(np.int32)})


def merge_windows(windows: DataFrame, window: int) -> DataFrame:
    """Join the windows (doc_id, start) of each document that touch into spans."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch["doc_id"].to_numpy()
                yield span_rows(batch["doc_id"], ids, batch["start"].to_numpy(), window)

    return (windows.select("doc_id", "start").repartition("doc_id").sortWithinPartitions("doc_id", "start")
            .mapInArrow(merge, "doc_id bigint, first int, end int"))


def covered(block: Block, counts: np.ndarray) -> np.ndarray:
    """Which of a block's items lie in the ``spans`` listed for their text; ``counts`` are items per text."""
    lists = block.column("spans")
    flat = lists.flatten()
    offsets = np.concatenate([[0], np.cumsum(counts)])
    base = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy())
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, base + flat.field(0).to_numpy(), 1)
    np.add.at(change, base + flat.field(1).to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0
