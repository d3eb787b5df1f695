"""Toxicity severity by ordinal regression on marker words.

Severity grades are ordered: 0 clean, 1 toxic, 2 severe. A cumulative-link
model holds one weight per text feature, shared by all grades, and one
threshold per step between grades: P(grade >= k) = logistic(w.x + b_k). It is
fitted as a single logistic regression over one row per document and step.

Features are words and word beginnings (so that inflected forms count
together) that labelled toxic documents hold far more often than others do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.text import LETTERS, Block, map_blocks, prefix_hashes, words
from tarmac.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
#: Features kept in the model, at most.
MAX_FEATURES = 2_000
PREFIX_BYTES = (4, 5, 6)
#: A document is toxic from this probability of grade 1 or more.
TOXIC_FROM = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with their shared weights, and the falling thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, block: Block) -> np.ndarray:
        """P(grade >= k) for every text of the block and k = 1, 2, ..."""
        doc, feature = matches(block, self.features)
        margin = np.bincount(doc, self.weights[feature], minlength=len(block))
        z = np.clip(margin[:, None] + self.thresholds[None, :], -700, 700)
        return 1 / (1 + np.exp(-z))


def text_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature hash of every word and word beginning in the block."""
    found = words(block, LETTERS)
    doc = np.repeat(np.arange(len(block)), found.counts)
    kinds = [found.hashes] + [prefix_hashes(block, found, n, LETTERS) for n in PREFIX_BYTES]
    return np.tile(doc, len(kinds)), np.concatenate(kinds)


def matches(block: Block, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs (text number, index in the sorted ``features``) that occur."""
    none = np.zeros(0, np.int64)
    if len(features) == 0 or len(block.data) == 0:
        return none, none
    doc, hashes = text_features(block)
    known = np.zeros(1 << 16, dtype=bool)
    known[features & np.uint64(0xFFFF)] = True
    maybe = known[hashes & np.uint64(0xFFFF)]
    doc, hashes = doc[maybe], hashes[maybe]
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[at] == hashes
    pairs = np.unique(doc[hit] * len(features) + at[hit])
    return pairs // len(features), pairs % len(features)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count(block: Block) -> pa.RecordBatch:
        doc, hashes = text_features(block)
        order = np.lexsort((doc, hashes))
        doc, hashes = doc[order], hashes[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        found, n = np.unique(hashes[new], return_counts=True)
        return pa.record_batch({"feature": found.view(np.int64), "n": n.astype(np.int64)})

    return map_blocks(count)(batches)


def fit_severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most :data:`SAMPLE_DOCUMENTS` labelled documents are used, chosen by a
    hash of their number. Labels only say whether a document is toxic; a toxic
    one is severe if it holds more distinct markers than the median toxic one.
    Null labels and texts are ignored. Without any toxic or any clean labelled
    document the model has no features and calls nothing toxic.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    texts = (docs.where("text IS NOT NULL").select("doc_id", "text")
             .join(F.broadcast(sample), "doc_id").select("toxic", "text"))
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(True, 0), totals.get(False, 0)
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(2, -20.0))
    if not n_toxic or not n_clean:
        return nothing
    least = max(2, n_toxic // 200)
    common = (texts.where("toxic").select("text").mapInArrow(_feature_counts, "feature bigint, n bigint")
              .groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
              .orderBy(F.desc("n"), "feature").limit(100 * MAX_FEATURES).toPandas())
    if common.empty:
        return nothing
    common = common.sort_values("feature", key=lambda c: c.to_numpy().view(np.uint64))
    candidates = common["feature"].to_numpy().view(np.uint64)

    def clean_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(candidates), dtype=np.int64)

        def add(block: Block) -> None:
            total[:] += np.bincount(matches(block, candidates)[1], minlength=len(candidates))

        for _ in map_blocks(add)(batches):
            pass
        some = np.flatnonzero(total)
        yield pa.record_batch({"at": some, "n": total[some]})

    clean = np.zeros(len(candidates))
    counted = (texts.where("NOT toxic").select("text").mapInArrow(clean_counts, "at bigint, n bigint")
               .groupBy("at").agg(F.sum("n").alias("n")).toPandas())
    clean[counted["at"].to_numpy(np.int64)] = counted["n"]
    toxic = common["n"].to_numpy(float)
    # Keep features whose rate among toxic documents is well above the rate among
    # clean ones even when both are moved two standard deviations together.
    low = (toxic - 2 * np.sqrt(toxic)) / n_toxic
    high = (clean + 2 * np.sqrt(clean) + 1) / n_clean
    keep = np.flatnonzero(low > 2 * high)
    keep = np.sort(keep[np.argsort(-(low / high)[keep], kind="stable")[:MAX_FEATURES]])
    if not len(keep):
        return nothing
    return _fit(texts, candidates[keep], nothing)


def _fit(texts: DataFrame, features: np.ndarray, nothing: SeverityModel) -> SeverityModel:
    def listed(block: Block) -> pa.RecordBatch:
        doc, feature = matches(block, features)
        ends = np.searchsorted(doc, np.arange(len(block) + 1)).astype(np.int32)
        return pa.record_batch({"toxic": block.column("toxic"),
                                "found": pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32)))})

    rows = texts.mapInArrow(map_blocks(listed), "toxic boolean, found array<int>").persist()
    middle = rows.where("toxic AND size(found) > 0").agg(F.percentile_approx(F.size("found"), 0.5)).first()[0]
    if middle is None:
        rows.unpersist()
        return nothing
    grade = F.when(~F.col("toxic"), 0).when(F.size("found") > middle, 2).otherwise(1)
    # The second step has a feature of its own, whose weight moves its threshold.
    count = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(len(features))] + ["second step"], "present", "features", binary=True)
    steps = count.transform(
        rows.withColumn("step", F.explode(F.array(F.lit(1), F.lit(2))))
        .select((grade >= F.col("step")).cast("double").alias("label"),
                F.concat(F.col("found").cast("array<string>"),
                         F.when(F.col("step") == 2, F.array(F.lit("second step"))).otherwise(F.array().cast("array<string>"))).alias("present")))
    fitted = LogisticRegression(regParam=1e-4, standardization=False, maxIter=60).fit(steps)
    rows.unpersist()
    weights = fitted.coefficients.toArray()
    thresholds = fitted.intercept + np.array([0.0, min(weights[-1], 0.0)])
    return SeverityModel(features, weights[:-1], thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every document with a doc_id.

    Returns doc_id, severity (the expected grade, 0 to 2), p_toxic and toxic.
    Null and empty texts hold no marker and are clean. Other columns of
    ``docs`` are ignored.
    """

    def score(block: Block) -> pa.RecordBatch:
        p = model.probabilities(block)
        return pa.record_batch({"doc_id": block.column("doc_id"), "severity": p.sum(axis=1),
                                "p_toxic": p[:, 0], "toxic": p[:, 0] >= TOXIC_FROM})

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        map_blocks(score), "doc_id bigint, severity double, p_toxic double, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The documents that are not toxic, with all their columns."""

    def clean(block: Block) -> pa.RecordBatch:
        return block.rows.filter(pa.array(model.probabilities(block)[:, 0] < TOXIC_FROM))

    return docs.mapInArrow(map_blocks(clean), docs.schema)


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of every row of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, root, "documents")
    return score_severity(docs, fit_severity_model(docs, read_table(spark, root, "labels")))
