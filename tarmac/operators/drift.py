"""How far the values of columns have moved between two tables.

Both tables are reduced to one row per column and distinct value with its number
of rows on either side; everything after that works on these counts. Running
shares of sorted numbers are summed in two steps, within ranges of 65,536 whole
numbers and over the ranges, so that no task holds all values of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a number that tell values of one range apart.
RANGE_BITS = 16

_SIDES = ["before", "after"]


def _value_counts(before: DataFrame, after: DataFrame, columns: list[str], numbers: bool) -> DataFrame:
    """``column_name``, ``value`` and its number of rows ``before`` and ``after``."""
    kind = "bigint" if numbers else "string"
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns))
    both = [rows.select(F.inline(pairs)).select("*", F.lit(side == "before").alias("is_before")) for rows, side in zip((before, after), _SIDES)]
    return both[0].unionByName(both[1]).groupBy("column_name", "value").agg(
        F.count_if("is_before").alias("before"), F.count_if(~F.col("is_before")).alias("after"))


def _running(counts: DataFrame) -> DataFrame:
    """``counts`` with each side's rows up to and including the value."""
    ranged = counts.withColumn("range", F.shiftright("value", RANGE_BITS))
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranged.groupBy("column_name", "range").agg(*(F.sum(s).alias(s) for s in _SIDES))
    starts = ranges.select("column_name", "range", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_start") for s in _SIDES))
    return ranged.join(starts, ["column_name", "range"]).select(
        "column_name", *_SIDES, *((F.col(f"{s}_start") + F.sum(s).over(within)).alias(f"{s}_upto") for s in _SIDES))


def distribution_drift(before: DataFrame, after: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """One row per column: ``column_name``, the rows on either side (``before``,
    ``after``) and ``drift``, from 0 (same distribution) to 1 (no value in common).

    For ``numbers`` (whole numbers) it is the largest difference between the shares
    of rows up to any value, for ``texts`` half the sum of the differences between
    the shares of each value. NULL counts as a text of its own; numbers must not be
    NULL. ``drift`` is NULL if a side is empty.
    """
    whole, words = _value_counts(before, after, numbers, True), _value_counts(before, after, texts, False)
    counted = whole.drop("value").unionByName(words.drop("value"))
    sizes = F.broadcast(counted.groupBy("column_name").agg(*(F.sum(s).alias(f"{s}_rows") for s in _SIDES)))  # a row per column

    def moved(counts: list[str]) -> Column:
        shares = [F.try_divide(F.col(c).cast("double"), F.col(f"{s}_rows")) for c, s in zip(counts, _SIDES)]
        return F.abs(shares[0] - shares[1])

    drift = (_running(whole).join(sizes, "column_name").groupBy("column_name").agg(F.max(moved([f"{s}_upto" for s in _SIDES])).alias("drift"))
             .unionByName(words.join(sizes, "column_name").groupBy("column_name").agg((F.sum(moved(_SIDES)) / 2).alias("drift"))))
    names = before.sparkSession.createDataFrame([(c,) for c in [*numbers, *texts]], "column_name string")
    return names.join(sizes, "column_name", "left").join(drift, "column_name", "left").select(
        "column_name", *(F.coalesce(f"{s}_rows", F.lit(0)).alias(s) for s in _SIDES), "drift")
