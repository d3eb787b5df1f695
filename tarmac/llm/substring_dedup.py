"""Removing long passages that an earlier document already holds.

The passages form a de Bruijn graph: every run of 50 words is an edge, and a
text is a walk. Runs that follow one another and share an anchor are compacted
into one path when they are hashed. A join finds the anchors that several
documents share. Paths that do not branch, because all their occurrences agree,
are judged whole; branching paths are judged edge by edge. Document and word
numbers then lead back to the text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.repeats import covered, find_paths, merge_windows, window_rows, with_spans
from tarmac.llm.store import keep
from tarmac.llm.text import Block, map_blocks, words
from tarmac.sources.tables import read_table

#: Words of the short runs that serve as anchors.
ANCHOR_WORDS = 16


def _word_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    found = words(block)
    return found.hashes, found.offsets


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Spans of words (doc_id, first, end) in runs of ``length`` words that a smaller doc_id also has."""
    docs = docs.where("doc_id IS NOT NULL")
    paths = find_paths(docs, _word_codes, length, ANCHOR_WORDS)
    shared = paths.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    paths = keep(paths.join(keep(shared.select("anchor"), "shared-anchors"), "anchor"), "shared-paths")
    firsts = keep(paths.groupBy("anchor", "path").agg(F.min("doc_id").alias("first_id")), "first-paths")
    marked = paths.join(firsts, ["anchor", "path"])
    whole = marked.where("doc_id > first_id").select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + F.col("more") + length).alias("end"))
    branching = firsts.groupBy("anchor").agg(F.min("path").alias("low"), F.max("path").alias("high")).where("low <> high")
    branches = marked.where("doc_id = first_id").join(keep(branching.select("anchor"), "branching-anchors"), "anchor")
    edges = keep(window_rows(docs, _word_codes, length, branches), "edges")
    first_edges = keep(edges.groupBy("anchor", "window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                       .where("low < high").select("anchor", "window", "low"), "first-edges")
    single = edges.join(first_edges, ["anchor", "window"]).where("doc_id > low")
    return whole.unionByName(merge_windows(single, length))


def drop_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the passages that an earlier one has.

    A word goes if it lies in a run of ``length`` words that also starts in a
    document with a smaller doc_id; all runs are judged on the given texts.
    Returns doc_id, n_words, n_removed and text, the words that stay joined by
    one blank. Null and blank texts have no words; rows without doc_id are left
    out. Repeats within one document stay, and rows that repeat a doc_id count
    as one document. Other columns are ignored.
    """

    def cut(block: Block) -> pa.RecordBatch:
        texts = [block.text(i).split() for i in range(len(block))]
        counts = np.array([len(t) for t in texts], np.int64)
        gone = covered(block, counts)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
        kept = [b" ".join(compress(t, ~gone[offsets[i]:offsets[i + 1]]) if removed[i] else t) for i, t in enumerate(texts)]
        return pa.record_batch({"doc_id": block.column("doc_id"), "n_words": counts, "n_removed": removed.astype(np.int64),
                                "text": pa.array(kept, pa.binary()).cast(pa.string())})

    return with_spans(docs.where("doc_id IS NOT NULL"), repeated_passages(docs, length)).mapInArrow(
        map_blocks(cut), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def documents_without_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages of 50 words leaves of every row of ``documents``."""
    return drop_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
