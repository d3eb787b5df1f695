"""Turn a table of documents into a mixed, tokenised training corpus.

The stages drop toxic documents, drop exact copies, keep one document of each
group of near copies, mix the sources to target weights and encode the texts.
Each stage's result is stored before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.bpe import encode_texts, read_tokenizer
from tarmac.llm.exact_dedup import drop_copies
from tarmac.llm.jaccard_join import drop_similar
from tarmac.llm.mixing import mix_sources
from tarmac.llm.store import keep
from tarmac.llm.toxicity import drop_toxic, fit_severity_model
from tarmac.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a severity model, fitted on ``labels``, does not find toxic."""
    return drop_toxic(docs, fit_severity_model(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each distinct text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar texts: five-word shingles, similarity 0.8."""
    return drop_similar(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources have weights 1, 2, 3 in turn; repeats are rows of their own."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (little-endian unsigned 32-bit numbers) of each document, and the text they decode to."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encode_texts(docs, tokenizer).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing", mixed),
    ("BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
