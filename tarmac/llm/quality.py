"""Quality selection by importance resampling.

Two generative models over hashed n-grams (words and word pairs) describe good
text, from documents labelled as good, and raw text, from all documents. The
logarithm of their likelihood ratio is a document's importance weight. Adding
Gumbel noise and keeping the largest sums draws documents without replacement
with probabilities in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.store import keep
from tarmac.llm.text import LOWER_ASCII, Block, combine, map_blocks, words
from tarmac.sources.tables import read_table

#: Cells that n-grams are hashed to.
CELLS = 1 << 16
#: Labelled documents that the model of good text is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
#: Count that every cell has beforehand, as a share of the mean count.
SMOOTHING = 0.1


def ngram_cells(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and cell of every word and every pair of neighbouring words."""
    found = words(block, LOWER_ASCII)
    doc = np.repeat(np.arange(len(block)), found.counts)
    pairs = combine(found.hashes[:-1], found.hashes[1:])
    inside = doc[:-1] == doc[1:]
    cells = np.concatenate([found.hashes, pairs[inside]]) & np.uint64(CELLS - 1)
    return np.concatenate([doc, doc[:-1][inside]]), cells.astype(np.int64)


def _distribution(texts: DataFrame) -> np.ndarray:
    """Smoothed shares of the cells over all ``texts``; each task sends one count per cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)

        def add(block: Block) -> None:
            total[:] += np.bincount(ngram_cells(block)[1], minlength=CELLS)

        for _ in map_blocks(add)(batches):
            pass
        some = np.flatnonzero(total)
        yield pa.record_batch({"cell": some, "n": total[some]})

    found = (texts.select("text").mapInArrow(count, "cell bigint, n bigint")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(CELLS)
    total[found["cell"].to_numpy(np.int64)] = found["n"]
    total += SMOOTHING * total.mean() + 1e-9
    return total / total.sum()


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, seed: int = 29) -> DataFrame:
    """Draw the ``share`` of ``docs`` (doc_id, text) most like the good documents.

    ``labels`` has doc_id and quality (1 good, 0 poor); at most
    :data:`SAMPLE_DOCUMENTS` of them, chosen by a hash of doc_id, form the model
    of good text. ``share`` defaults to the share of good documents among them.

    Returns doc_id, log_weight (log-likelihood ratio), gumbel_key (with noise)
    and kept. Null and empty texts weigh 0. Ties go to the smaller doc_id; rows
    without doc_id are left out; other columns are ignored. Without good labels
    every weight is 0 and the draw is uniform.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sample = keep(labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
                  .agg((F.min("quality") > 0).alias("good"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS), "quality-labels")
    if share is None:
        share = sample.agg(F.avg(F.col("good").cast("int"))).first()[0] or 1.0
    good = _distribution(docs.join(F.broadcast(sample.where("good")), "doc_id"))
    ratio = np.log(good) - np.log(_distribution(docs))
    ratio -= 0 if np.ptp(good) else ratio

    def weigh(block: Block) -> pa.RecordBatch:
        doc, cells = ngram_cells(block)
        return pa.record_batch({"doc_id": block.column("doc_id"),
                                "log_weight": np.bincount(doc, ratio[cells], minlength=len(block))})

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keys = keep(docs.mapInArrow(map_blocks(weigh), "doc_id bigint, log_weight double")
                .withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    return mark_largest(keys, "gumbel_key", round(share * keys.count()))


def mark_largest(table: DataFrame, key: str, k: int) -> DataFrame:
    """Mark the ``k`` rows with the largest ``key`` (ties: smaller doc_id) as ``kept``.

    The k-th largest value is found by counting rows in ever narrower bands,
    so rows are never brought together in one task.
    """
    if k <= 0:
        return table.withColumn("kept", F.lit(False))
    low, high = table.agg(F.min(key), F.max(key)).first()
    if low is None:
        return table.withColumn("kept", F.lit(True))
    above, bands = 0, 1024
    while True:
        width = (high - low) / bands
        band = F.least(F.floor((F.col(key) - low) / width), F.lit(bands - 1)) if width > 0 else F.lit(0)
        inside = table.where(F.col(key).between(low, high))
        counts = {r["band"]: (r["n"], r["low"], r["high"]) for r in inside.groupBy(band.alias("band")).agg(
            F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()}
        for b in sorted(counts, reverse=True):
            n, new_low, new_high = counts[b]
            if above + n >= k:
                break
            above += n
        if new_low == new_high:
            break
        low, high = new_low, new_high
    if above + n == k:
        return table.withColumn("kept", F.col(key) >= new_low)
    tied = table.where(F.col(key) == new_low).orderBy("doc_id").select("doc_id").limit(k - above)
    last = tied.agg(F.max("doc_id")).first()[0]
    return table.withColumn("kept", (F.col(key) > new_low) | (F.col(key) == new_low) & (F.col("doc_id") <= last))


def selected_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every row of ``documents`` and whether the draw keeps it."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
