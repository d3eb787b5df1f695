"""Exact Jaccard similarity join over word shingles, as a metric-space join.

The Jaccard distance is a metric. The pivots are the sets that hold a single
shingle: a document is nearest to the pivots of its own shingles, and ties go
to the pivot that comes first in a fixed order, rare shingles before common
ones. That gives every document a Voronoi region. By the triangle inequality a
document within the joining distance shares all but a few of its shingles, so
its region is among the first few pivots in order. Documents are replicated
into that window of regions, and any two that link meet in one of them. Long
documents have a slightly wider window and must meet in several regions, which
unrelated ones hardly do.

Regions then join recursively. Each round makes some documents of a region its
pivots and pairs the others with those that a lower bound of the distance lets
through. Paired documents become one class, and only documents of regions that
still hold several classes go on, with eight times as many pivots. A group of many near
copies thus costs a few pairs a document, not one for every two. Documents of
different classes cannot link. A class that fits one task is compared there in
full; in a larger one the same rounds run again, and this time only documents
whose full sets are close enough join a class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components, smallest_linked
from tarmac.llm.store import join_few, keep, pick_documents
from tarmac.llm.text import LOWER_ASCII, Block, combine, map_blocks, words
from tarmac.sources.tables import read_table

#: Documents and shingles up to which a class is compared in one task.
CLASS_DOCUMENTS, CLASS_SHINGLES = 2_000, 1_000_000
#: Cells of the table that tells common shingles from rare ones.
FREQUENCY_CELLS = 1 << 16
#: For every so many shingles, a document lies in one more region and two documents need one more in common.
SHINGLES_PER_REGION = 50


def shingle_sets(block: Block, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text in the block.

    A text with fewer than ``size`` words has one shingle of all its words,
    and a text without words has none.
    """
    found = words(block, LOWER_ASCII)
    h = found.hashes
    runs = combine(*(h[i:len(h) - size + 1 + i] for i in range(size))) if len(h) >= size else h[:0]
    for first, last in zip(found.offsets[:-1], found.offsets[1:]):
        n = last - first
        if n >= size:
            own = np.sort(runs[first:last - size + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif n:
            yield combine(*(h[i:i + 1] for i in range(first, last)), np.full(1, n, np.uint64))
        else:
            yield h[:0]


def _frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """For each cell of shingle hashes, how far its count lies above the usual one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_CELLS, dtype=np.int64)

        def add(block: Block) -> None:
            cells = [own & np.uint64(FREQUENCY_CELLS - 1) for own in shingle_sets(block, size)]
            total[:] += np.bincount(np.concatenate(cells).astype(np.int64), minlength=FREQUENCY_CELLS)

        for _ in map_blocks(add)(batches):
            pass
        some = np.flatnonzero(total)
        yield pa.record_batch({"cell": some, "n": total[some]})

    counts = (docs.select("text").mapInArrow(count, "cell bigint, n bigint")
              .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(FREQUENCY_CELLS)
    total[counts["cell"].to_numpy(np.int64)] = counts["n"]
    usual = np.median(total)
    above = (total - usual) / (5 * np.sqrt(usual + 1))
    return np.clip(4 * np.log2(np.maximum(above, 1)), 0, 255).astype(np.uint64)


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, set digest and parity sketch of every document.

    The sketch flips one of 256 bits for each shingle. Two sketches therefore
    differ in at most as many bits as the sets differ in shingles, which rules
    pairs out without an error.
    """

    def describe(block: Block) -> pa.RecordBatch:
        sets = list(shingle_sets(block, size))
        bits = np.array([np.bincount((own >> np.uint64(20) & np.uint64(255)).astype(np.int64), minlength=256) for own in sets])
        sketch = np.packbits((bits & 1).astype(np.uint8), axis=1).view(np.int64)
        return pa.record_batch({
            "doc_id": block.column("doc_id"), "n_shingles": np.array([len(own) for own in sets], np.int64),
            "digest": pa.array([_digest(own) for own in sets], pa.binary()),
            **{f"s{i}": np.ascontiguousarray(sketch[:, i]) for i in range(4)}})

    return docs.mapInArrow(map_blocks(describe), "doc_id bigint, n_shingles bigint, digest binary, "
                                                 "s0 bigint, s1 bigint, s2 bigint, s3 bigint")


def _region_lists(rows: DataFrame, about: DataFrame, key: str) -> DataFrame:
    """The rows of ``about``, each with the list ``regions`` of its pivots and these regions' ``members``.

    ``rows`` has ``pivot`` and ``key``; regions with one member are left out.
    """
    sizes = rows.groupBy("pivot").agg(F.count("*").alias("members")).where("members > 1")
    lists = rows.join(sizes, "pivot").groupBy(key).agg(F.collect_list(F.struct("pivot", "members")).alias("regions"))
    return keep(lists.join(about, key), "region-lists")


def _regions(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Which different shingle sets meet in which pivot's region: a row per set with the list of its regions."""
    levels = _frequency_levels(docs, size)

    def replicate(block: Block) -> pa.RecordBatch | None:
        pivots, members = [], []
        for own in shingle_sets(block, size):
            if len(own):
                order = levels[(own & np.uint64(FREQUENCY_CELLS - 1)).astype(np.int64)] << np.uint64(56) | own >> np.uint64(8)
                further = len(own) // SHINGLES_PER_REGION
                window = np.sort(order)[:len(own) - (len(own) * percent + 99) // 100 + 1 + further]
                pivots.append(window)
                members.append(np.full(len(window), int.from_bytes(_digest(own)[:8], "big", signed=True)))
        if not pivots:
            return None
        return pa.record_batch({"pivot": np.concatenate(pivots).view(np.int64), "member": np.concatenate(members)})

    windows = docs.select("text").mapInArrow(map_blocks(replicate), "pivot bigint, member bigint")
    shared = keep(windows.groupBy("pivot").agg(F.min("member").alias("low"), F.max("member").alias("high"))
                  .where("low <> high").select("pivot"), "shared-pivots")
    member = F.conv(F.substring(F.hex("digest"), 1, 16), 16, -10).cast("bigint")
    return _region_lists(keep(windows.join(shared, "pivot").distinct(), "regions"), classes.withColumn("member", member).drop("digest"), "member")


def _linked(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose full shingle sets are similar enough."""

    def sets(block: Block) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": block.column("doc_id"),
                                "shingles": pa.array([own.tobytes() for own in shingle_sets(block, size)], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                close.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    shingles = keep(join_few(docs, ids, "doc_id").mapInArrow(map_blocks(sets), "doc_id bigint, shingles binary"), "shingles")
    return (pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint"))


def stars(pairs: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same documents as ``pairs``.

    All partners of a document are linked to the smallest of them. In a group of
    near copies many documents have the same partners, so a link for each
    document stays of a pair for each document and partner.
    """
    low = F.min("b").over(Window.partitionBy("a"))
    return pairs.select(F.explode(F.array("a", "b")).alias("a"), low.alias("b")).distinct()


def _join_regions(sets: DataFrame, percent: int, test: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """Classes (node, component) of documents that meet in a region and pass ``test``.

    ``sets`` are stored rows of :func:`_region_lists`. ``test`` gets pairs (a, b)
    that the lower bound lets through, for each document those with its nearest
    pivots first, and returns those that join; without a test all of them do. The
    result is None if nothing joins.

    A round has seen all pairs of a region that has no more members than pivots.
    Documents go on to the next round, with all of their regions, if one of these
    still holds several classes and, without a test, more members than that.
    """
    first_pivots = 16 if test else 256
    largest = sets.agg(F.max(F.array_max("regions.members"))).first()[0] or 0
    differ = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in ("s0", "s1", "s2", "s3"))
    total = F.col("n_shingles") + F.col("other_n_shingles")
    tested = groups = None
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)

    def grouped(links: DataFrame) -> DataFrame:
        known = links if groups is None else links.unionByName(groups.toDF("a", "b"))
        return keep(connected_components(known), "groups")

    def in_groups(rows: DataFrame) -> DataFrame:
        """A row per document and region, with the document's class."""
        if groups is not None:
            rows = rows.join(groups.toDF("id", "group"), "id", "left")
        group = F.col("id") if groups is None else F.coalesce("group", "id")
        return rows.select("id", "n_shingles", "s0", "s1", "s2", "s3", group.alias("group"), F.inline("regions"))

    width, active = 1, sets
    while largest > 1:
        pivots = first_pivots * width
        now = in_groups(active)
        others = now.where(place * F.col("members") < pivots).drop("members")
        others = others.toDF(*(c if c == "pivot" else f"other_{c}" for c in others.columns))
        near = (now.join(others, "pivot").where(F.col("group") != F.col("other_group"))
                .where(100 * F.least("n_shingles", "other_n_shingles") >= percent * F.greatest("n_shingles", "other_n_shingles"))
                .where(differ * (100 + percent) <= total * (100 - percent))
                .groupBy(F.col("id").alias("a"), F.col("other_id").alias("b"))
                .agg(F.count("*").alias("shared"), F.first(F.least("n_shingles", "other_n_shingles")).alias("least"))
                .where(F.col("shared") > F.floor(F.col("least") / SHINGLES_PER_REGION)))
        if tested is not None:
            near = near.join(tested, ["a", "b"], "left_anti")
        if test:
            nearest = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
            near = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= width)
        near = keep(near.select("a", "b"), "pairs")
        if not near.isEmpty():
            groups = grouped(test(near) if test else stars(near))
            if test:
                near = near.union(near.select("b", "a"))
                tested = near if tested is None else tested.unionByName(near)
        elif test and pivots >= largest:
            break
        if not test and pivots >= largest:
            break
        left = in_groups(active).select("pivot", "id", "group", "members").where(F.lit(True) if test else F.col("members") > pivots)
        several = left.groupBy("pivot").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("pivot")
        open_ids = keep(left.join(several, "pivot", "left_semi").select("id").distinct(), "open")
        if open_ids.isEmpty():
            break
        active = keep(active.join(open_ids, "id", "left_semi"), "active")
        width *= 8
    return groups


def _compare_classes(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Split each stored class (doc_id, class), which fits one task, into linked groups (node, component)."""

    def sets(block: Block) -> pa.RecordBatch:
        return pa.record_batch({"class": block.column("class"), "doc_id": block.column("doc_id"),
                                "shingles": pa.array([own.tobytes() for own in shingle_sets(block, size)], pa.binary())})

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        own = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        n = np.array([len(x) for x in own])
        names, cell = np.unique(np.concatenate(own), return_inverse=True)
        doc = np.repeat(np.arange(len(own)), n)
        order = np.argsort(cell, kind="stable")
        cell, doc = cell[order], doc[order]
        common = np.zeros((len(own), len(own)), dtype=np.float32)
        for first in range(0, len(names), 2048):
            a, b = np.searchsorted(cell, [first, first + 2048])
            held = np.zeros((len(own), 2048), dtype=np.float32)
            held[doc[a:b], cell[a:b] - first] = 1
            common += held @ held.T
        i, j = np.nonzero(100 * common.astype(np.int64) >= percent * (n[:, None] + n - common.astype(np.int64)))
        ids = group["doc_id"].to_numpy()
        return pa.table({"node": ids, "component": ids[smallest_linked(i, j, len(ids))]})

    return (join_few(docs, classes, "doc_id").select("doc_id", "text", "class")
            .mapInArrow(map_blocks(sets), "class bigint, doc_id bigint, shingles binary")
            .groupBy("class").applyInArrow(compare, "node bigint, component bigint"))


def link_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by chains of similar shingle sets.

    Two documents link when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. Words are compared with A-Z
    in lower case. Returns doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to. Null, empty and blank texts have no shingles and
    link with nothing; rows without doc_id are left out; rows that repeat a
    doc_id with the same text get a row each. Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    known = keep(_describe(docs, size), "shingle-counts")
    sets = keep(known.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "s0", "s1", "s2", "s3"))), "shingle-sets")
    out = known.join(sets.select("digest", "id"), "digest", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id"))
    regions = _regions(docs, sets, size, percent)
    classes = _join_regions(regions, percent)
    if classes is None:
        return out.withColumnRenamed("id", "component_id")

    sizes = (classes.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles")))
    fits = (F.col("documents") <= CLASS_DOCUMENTS) & (F.col("shingles") <= CLASS_SHINGLES)
    sizes = keep(sizes.select("component", fits.alias("fits")), "class-sizes")
    classes = keep(classes.join(sizes, "component").toDF("class", "doc_id", "fits"), "classes")
    groups = _compare_classes(docs, keep(classes.where("fits").drop("fits"), "small-classes"), size, percent)
    large = classes.where("NOT fits").select(F.col("doc_id").alias("id"))
    if not large.isEmpty():
        inner = regions.join(large, "id")
        inner = _region_lists(inner.select("id", F.inline("regions")).drop("members"), inner.drop("regions"), "id")
        again = _join_regions(inner, percent, lambda pairs: _linked(docs, pairs, size, percent))
        groups = groups if again is None else groups.unionByName(again)
    return out.join(groups.toDF("id", "found"), "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("found", "id").alias("component_id"))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that :func:`link_similar` finds, the one with the smallest doc_id.

    A row that is repeated with its doc_id stays once.
    """
    first = keep(link_similar(docs, size, percent).where("doc_id = component_id").select("doc_id"), "group-heads")
    return pick_documents(docs, first)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups among all ``documents`` with three-word shingles and a similarity of 0.9."""
    return link_similar(read_table(spark, root, "documents"), size=3, percent=90)
