"""Mixing sources to target weights.

Every source gets a target number of words. A source is cut into blocks of
documents by a hash of their doc_id. Its target is met by whole passes over the
source and one partial pass that takes blocks in a permuted order. Documents are
never cut: of the last block the pass takes as many as come nearest to the
target, so a source misses its target by half a document at most.

The drawn blocks then go to output shards. A splitting tree halves the shards
again and again and divides the blocks of each source between the halves by a
multivariate hypergeometric draw, so every shard holds a fair sample of the mix
while the totals stay exact. Shards take disjoint runs of each source's
permuted blocks and shuffle their documents locally.

All draws depend only on the data and ``seed``, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.store import join_few, keep
from tarmac.llm.text import Block, map_blocks, word_bounds
from tarmac.sources.tables import read_table

#: Words that a block of one source holds, about.
BLOCK_WORDS = 50_000
#: Blocks that an output shard holds, about.
SHARD_BLOCKS = 200
#: A source is repeated at most so many times.
MOST_PASSES = 3
WEIGHTS = (1, 2, 3)


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: int = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most`` times its size.

    What a capped source cannot take is shared among the others by weight.
    """
    out = [0.0] * len(sizes)
    free, left = set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def split_blocks(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Divide each source's blocks among shards of equal size; returns shards x sources."""
    draw = np.random.Generator(np.random.PCG64(seed))
    total = int(quotas.sum())
    ends = np.arange(shards + 1) * total // shards
    out = np.zeros((shards, len(quotas)), dtype=np.int64)

    def divide(first: int, last: int, counts: np.ndarray) -> None:
        if last - first == 1:
            out[first] = counts
            return
        middle = (first + last) // 2
        left = draw.multivariate_hypergeometric(counts, int(ends[middle] - ends[first]), method="marginals")
        divide(first, middle, left)
        divide(middle, last, counts - left)

    divide(0, shards, quotas.astype(np.int64))
    return out


def _sizes(docs: DataFrame) -> DataFrame:
    def count(block: Block) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": block.column("doc_id"), "source": block.column("source"),
                                "size": np.diff(word_bounds(block)[2]).astype(np.int64)})

    return docs.where("doc_id IS NOT NULL").select("doc_id", "source", "text").mapInArrow(
        map_blocks(count), "doc_id bigint, source string, size bigint")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """How many words of each document the mix takes, and where its blocks go.

    Sources are ordered by code point, null last, and take ``weights`` in turn.
    The first table has doc_id, source, size, source_size, target, taken, and the
    document's ``source_no`` and ``block``. The second has source_no, block and
    pass with the ``shard`` they go to. ``taken`` is always a multiple of size.
    Null and blank texts have size 0 and nothing taken; rows without doc_id are
    left out; a row that repeats a doc_id counts each time, and rows that share one are
    taken equally often. The table of sources (one row each) is computed on the
    driver.
    """
    spark = docs.sparkSession
    sizes = keep(_sizes(docs), "document-sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    totals = [r["n"] for r in found]
    targets = target_sizes(totals, [weights[i % len(weights)] for i in range(len(found))])
    rows = []
    for i, (r, n, target) in enumerate(zip(found, totals, targets)):
        passes = min(round(target) // n, MOST_PASSES) if n else 0
        rows.append((r["source"], i, n, target, passes, round(target) - passes * n, -(-n // BLOCK_WORDS) or 1))
    sources = spark.createDataFrame(rows, "source string, source_no int, source_size bigint, target double, "
                                          "passes bigint, rest bigint, blocks bigint")
    spread = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    docs_in = sizes.join(F.broadcast(sources), sizes["source"].eqNullSafe(sources["source"])).select(
        "doc_id", sizes["source"], "size", "source_no", "source_size", "target", "passes", "rest",
        F.floor(spread * F.col("blocks")).alias("block"))
    filled = docs_in.where("size > 0")
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", F.lit(seed)), "block")
    blocks = (filled.groupBy("source_no", "block", "passes", "rest").agg(F.sum("size").alias("words"))
              .withColumn("part", F.least("words", F.greatest(F.lit(0), F.col("rest") - F.sum("words").over(permuted) + F.col("words")))))
    blocks = keep(blocks, "blocks")
    inside = Window.partitionBy("source_no", "block").orderBy(F.shiftright(F.xxhash64("doc_id", F.lit(seed + 1)), 1))
    before, until = (F.sum("size").over(inside.rangeBetween(Window.unboundedPreceding, end)) for end in (-1, Window.currentRow))
    plan = (filled.join(blocks.select("source_no", "block", "part"), ["source_no", "block"])
            .withColumn("again", (F.coalesce(before, F.lit(0)) + until < 2 * F.col("part")).cast("bigint"))
            .withColumn("taken", (F.col("passes") + F.col("again")) * F.col("size")))
    columns = ["doc_id", "source", "size", "source_size", "target", "taken", "source_no", "block"]
    empty = docs_in.where("size = 0").withColumn("taken", F.col("size"))

    drawn = blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes")))).where("pass < passes OR part > 0")
    quotas = {r["source_no"]: r["count"] for r in drawn.groupBy("source_no").count().collect()}
    quota = np.array([quotas.get(i, 0) for i in range(len(rows))] or [0], dtype=np.int64)
    shards = max(1, int(quota.sum()) // SHARD_BLOCKS)
    ends = split_blocks(quota, shards, seed).cumsum(axis=0)
    runs = spark.createDataFrame([(i, [int(x) for x in ends[:, i]]) for i in range(len(quota))], "source_no int, ends array<bigint>")
    order = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", "pass", F.lit(seed + 2)), "block", "pass")
    shard_of = (drawn.withColumn("place", F.row_number().over(order)).join(runs, "source_no")
                .select("source_no", "block", "pass", F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard")))
    return plan.select(columns).unionByName(empty.select(columns)), shard_of


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mixed corpus: whole documents with all their columns, in shards and shuffled.

    A document that the mix takes more than once appears in several rows. Rows
    that repeat a doc_id are drawn together, each as often as the plan says.
    """
    plan, shards = plan_mix(docs, weights, seed)
    units = (plan.where("taken > 0").withColumn("pass", F.explode(F.expr("sequence(0, taken div size - 1)")))
             .join(shards, ["source_no", "block", "pass"])
             .select("doc_id", "source", "shard", F.xxhash64("doc_id", "pass", F.lit(seed + 3)).alias("place")).distinct())
    mixed = join_few(docs.select("doc_id", F.struct("*").alias("doc")), keep(units, "mix"), "doc_id")
    mixed = mixed.where(F.col("doc.source").eqNullSafe(F.col("source")))
    return mixed.repartition("shard").sortWithinPartitions("shard", "place").select("doc.*")


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, by source weights 1, 2, 3 in turn."""
    plan, _ = plan_mix(read_table(spark, root, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")
