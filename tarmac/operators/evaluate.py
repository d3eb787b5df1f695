"""Evaluation of scored rows: filters, split sizes, accuracy and class metrics.

Inputs carry an integer ``status`` label and a double ``prediction``. Every
metric is one aggregation pass (counts with ``count_if``), so it scales with a
partial aggregate and never collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.status import NEGATIVE_DELAY_SIGN, status_expr, status_text_expr
from tarmac.schemas import SOURCE_ROW, STATUS_TEXTS


def _correct():
    return F.col("status") == F.col("prediction")


#: The smallest probability that a log loss counts with.
LEAST_PROBABILITY = 1e-15


def surprise(probability: Column) -> Column:
    """What a row adds to the log loss if its true status was given this probability."""
    return -F.log(F.greatest(probability, F.lit(LEAST_PROBABILITY)))


def constant_log_loss(learnt: list[Column], judged: list[Column]) -> Column:
    """The log loss of giving every row the shares of the statuses in other rows, from
    the counts of each status in those rows (``learnt``) and in the judged ones; NULL without rows."""
    total, rows = (sum(counts[1:], counts[0]) for counts in (learnt, judged))
    losses = [n * surprise(F.coalesce(F.try_divide(k, total), F.lit(0.0))) for k, n in zip(learnt, judged)]
    return F.try_divide(sum(losses[1:], losses[0]), rows)


def misclassified(df: DataFrame) -> DataFrame:
    """Rows whose prediction differs from the label."""
    return df.filter(F.col("status") != F.col("prediction"))


def correctly_classified(df: DataFrame, status: int | None = None) -> DataFrame:
    """Rows predicted right, optionally only those of one class."""
    cond = _correct() if status is None else _correct() & (F.col("status") == F.lit(status))
    return df.filter(cond)


def with_status(df: DataFrame, status: int) -> DataFrame:
    """Rows labelled ``status``."""
    return df.filter(F.col("status") == F.lit(status))


def split_summary(flagged: DataFrame, flag: str = "is_train") -> DataFrame:
    """``train_rows``, ``test_rows`` and ``train_ratio`` from a split flag, one pass."""
    agg = flagged.agg(
        F.count_if(F.col(flag)).cast("long").alias("train_rows"),
        F.count_if(~F.col(flag)).cast("long").alias("test_rows"),
    )
    total = F.col("train_rows") + F.col("test_rows")
    return agg.withColumn("train_ratio", F.try_divide(F.col("train_rows").cast("double"), total))


def accuracy(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``rows``, ``correct`` and ``accuracy`` (NULL for no rows), overall or per group."""
    aggs = [F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(_correct()).cast("long").alias("correct")]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def split_accuracy(flagged: DataFrame, flag: str = "is_train") -> DataFrame:
    """Accuracy on the training split, the test split and all rows, from one
    aggregation pass; the ``all`` row is the sum of the two splits."""
    tr, ok = F.col(flag), _correct()
    wide = flagged.agg(
        F.count_if(tr).cast("long").alias("tr"), F.count_if(~tr).cast("long").alias("te"),
        F.count_if(tr & ok).cast("long").alias("trc"), F.count_if(~tr & ok).cast("long").alias("tec"))
    rows = F.array(
        F.struct(F.lit("train").alias("split"), F.col("tr").alias("rows"), F.col("trc").alias("correct")),
        F.struct(F.lit("test").alias("split"), F.col("te").alias("rows"), F.col("tec").alias("correct")),
        F.struct(F.lit("all").alias("split"), (F.col("tr") + F.col("te")).alias("rows"),
                 (F.col("trc") + F.col("tec")).alias("correct")),
    )
    out = wide.select(F.inline(rows))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows")))


def confusion_matrix(df: DataFrame, n_classes: int = len(STATUS_TEXTS)) -> DataFrame:
    """Counts for every (status, prediction) pair of ``n_classes`` classes, 0
    when absent: one pass of conditional counts, unpivoted to one row per pair."""
    pairs = [(k, j) for k in range(n_classes) for j in range(n_classes)]
    wide = df.agg(*[
        F.count_if((F.col("status") == k) & (F.col("prediction") == float(j))).cast("long").alias(f"c{k}_{j}")
        for k, j in pairs])
    rows = F.array(*[
        F.struct(F.lit(k).alias("status"), F.lit(float(j)).alias("prediction"), F.col(f"c{k}_{j}").alias("rows"))
        for k, j in pairs])
    return wide.select(F.inline(rows))


def class_metrics(df: DataFrame, n_classes: int = len(STATUS_TEXTS)) -> DataFrame:
    """Per class: ``support``, ``predicted``, ``correct``, ``precision``, ``recall``.

    One pass computes, for every class, three conditional counts; the result
    is one wide row, unpivoted to one row per class.
    """
    aggs = []
    for k in range(n_classes):
        aggs += [
            F.count_if(F.col("status") == k).cast("long").alias(f"s{k}"),
            F.count_if(F.col("prediction") == float(k)).cast("long").alias(f"p{k}"),
            F.count_if((F.col("status") == k) & _correct()).cast("long").alias(f"c{k}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(k).alias("status"), F.col(f"s{k}").alias("support"),
                 F.col(f"p{k}").alias("predicted"), F.col(f"c{k}").alias("correct"))
        for k in range(n_classes)
    ])
    out = wide.select(F.inline(rows))
    return out.select(
        "status", "support", "predicted", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("predicted")).alias("precision"),
        F.try_divide(F.col("correct").cast("double"), F.col("support")).alias("recall"),
    )


def class_balance(flagged: DataFrame, flag: str = "is_train",
                  n_classes: int = len(STATUS_TEXTS)) -> DataFrame:
    """Per status: rows in each split and each split's share, all classes present."""
    aggs = []
    for k in range(n_classes):
        is_k = F.col("status") == k
        aggs += [F.count_if(is_k & F.col(flag)).cast("long").alias(f"tr{k}"),
                 F.count_if(is_k & ~F.col(flag)).cast("long").alias(f"te{k}")]
    wide = flagged.agg(*aggs)
    tr_total = sum((F.col(f"tr{k}") for k in range(n_classes)), F.lit(0))
    te_total = sum((F.col(f"te{k}") for k in range(n_classes)), F.lit(0))
    rows = F.array(*[
        F.struct(F.lit(k).alias("status"), F.col(f"tr{k}").alias("train_rows"),
                 F.col(f"te{k}").alias("test_rows"),
                 F.try_divide(F.col(f"tr{k}").cast("double"), tr_total).alias("train_share"),
                 F.try_divide(F.col(f"te{k}").cast("double"), te_total).alias("test_share"))
        for k in range(n_classes)
    ])
    return wide.select(F.inline(rows))


def monthly_outcomes(predictions: DataFrame, flights: DataFrame, delay_sign: int = NEGATIVE_DELAY_SIGN) -> DataFrame:
    """How published predictions turned out, per month of the flight.

    ``predictions`` are decoded messages: ``key`` (the flight's ``source_row`` as text),
    ``year``, ``month`` and ``predict``. ``flights`` are the rows known by now. A flight
    stored several times with different statuses has no clear outcome, and neither has
    one that is not stored yet: such predictions count as ``unclear`` and not in
    ``accuracy``, which is NULL for a month without clear outcomes. Repeated messages
    count each time. Both sides are reduced to a row per flight before they meet.
    """
    outcomes = (flights.select(F.col(SOURCE_ROW).cast("string").alias("key"), status_expr(delay_sign).alias("status"))
                .groupBy("key").agg(F.min("status").alias("status"), F.max("status").alias("other")))
    clear = outcomes.where("status = other").select("key", "status", status_text_expr("status").alias("outcome"))
    sent = predictions.groupBy("key", "year", "month", "predict").agg(F.count("*").alias("n"))

    def messages(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    months = sent.join(clear, "key", "left").groupBy("year", "month").agg(
        F.sum("n").alias("predictions"), messages(F.col("status").isNull()).alias("unclear"),
        messages(F.col("status") == 0).alias("on_time"), messages(F.col("predict") == F.col("outcome")).alias("correct"))
    return months.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("predictions") - F.col("unclear")))
