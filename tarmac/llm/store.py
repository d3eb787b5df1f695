"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.storage import work_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the stored table.

    The stored table survives lost executors and ends the plan's lineage.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows up to which a table of keys is sent to every executor.
FEW_ROWS = 1_000_000


def join_few(df: DataFrame, stored: DataFrame, key: str, how: str = "inner", few: int = FEW_ROWS) -> DataFrame:
    """Join of a wide table with a narrow stored one, which is counted first.

    Up to ``few`` rows are broadcast, so that the wide table need not
    move; beyond that both sides are shuffled by the key.
    """
    return df.join(F.broadcast(stored) if stored.count() <= few else stored, key, how)


def pick_documents(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose doc_id is in the stored table ``chosen``, each once.

    Of rows that repeat a doc_id with an equal text, white space aside, one
    stays. Only such rows are moved to find each other.
    """
    picked = join_few(docs, chosen, "doc_id", "left_semi")
    repeated = keep(docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return picked
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    again = join_few(picked.select("doc_id", text.alias("text"), F.struct("*").alias("doc")), repeated, "doc_id", "left_semi")
    once = again.groupBy("doc_id", "text").agg(F.first("doc").alias("doc")).select("doc.*")
    return join_few(picked, repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)
