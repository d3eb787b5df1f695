"""Per-group status counts: the route monitor's aggregate and its batch cousins.

One aggregate serves batch tables and streams alike. ``flight_count`` counts
rows whose first key is non-NULL (so a NULL-origin group reports 0 flights);
each class count counts rows whose status text matches exactly. Texts that
match no class (other spellings, NULL) add to ``flight_count`` only.

The aggregate is a plain ``groupBy().agg()`` of counts, so Spark runs it as a
partial (map-side) aggregate followed by a final one: each task folds its rows
into one row per group before the shuffle, which also absorbs a hot key such
as a hub airport without salting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.status import LATE_POSITIVE_SIGN, status_label_text_expr
from tarmac.schemas import ROUTE_KEYS, STATUS_COUNT_COLUMNS


def status_count_aggs(text: str = "predict", flights_of: str | None = None) -> list[Column]:
    """``flight_count`` and the four class counts as aggregate expressions."""
    aggs = [F.count(F.col(flights_of) if flights_of else F.lit(1)).alias("flight_count")]
    for name, label in STATUS_COUNT_COLUMNS:
        aggs.append(F.count_if(F.col(text) == F.lit(label)).alias(name))
    return aggs


def status_counts(df: DataFrame, keys: list[str] | tuple[str, ...], text: str = "predict") -> DataFrame:
    """Counts per distinct key tuple (NULL is a group of its own)."""
    keys = list(keys)
    return df.groupBy(*keys).agg(*status_count_aggs(text, keys[0]))


def route_counts(df: DataFrame, keys: tuple[str, ...] | list[str] = tuple(ROUTE_KEYS),
                 text: str = "predict") -> DataFrame:
    """Per-route prediction counts, in the published column order."""
    return status_counts(df, keys, text)


def with_status_text(flights: DataFrame, delay_sign: int = LATE_POSITIVE_SIGN,
                     name: str = "predict") -> DataFrame:
    """Label raw flights and attach the status text that the counts match on."""
    return flights.withColumn(name, status_label_text_expr(delay_sign))


def flight_status_counts(flights: DataFrame, keys: list[str] | tuple[str, ...],
                         delay_sign: int = LATE_POSITIVE_SIGN) -> DataFrame:
    """Status counts of raw flight rows per key; labels use ``delay_sign``."""
    keys = list(keys)
    labelled = with_status_text(flights.select(*keys, "arrdelay", "depdelay", "cancelled", "diverted"),
                                delay_sign)
    return status_counts(labelled, keys)


def status_shares(counts: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Each class's share of a group's rows, from :func:`status_counts` output
    computed over rows with every key non-NULL (so ``flight_count`` is the row count)."""
    keys = list(keys)
    rows = F.col("flight_count")
    return counts.select(
        *keys,
        rows.alias("rows"),
        (F.col("ontime_count") / rows).alias("ontime_share"),
        (F.col("delayed_15_count") / rows).alias("delayed_15_share"),
        (F.col("delayed_60_count") / rows).alias("delayed_60_share"),
        (F.col("cancel_diverted_count") / rows).alias("cancel_diverted_share"),
    )


def top_groups(counts: DataFrame, n: int, by: str, tie_keys: list[str]) -> DataFrame:
    """The ``n`` groups with the largest ``by``, ties broken by ``tie_keys``
    ascending, numbered 1..n as ``rank``.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps only its best ``n`` rows, so no full sort or single-partition window
    over all groups is needed; the window only numbers the ``n`` survivors.
    """
    order = [F.col(by).desc()] + [F.col(k).asc() for k in tie_keys]
    best = counts.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in counts.columns])


def latest_counts(updates: DataFrame, keys: tuple[str, ...] | list[str] = tuple(ROUTE_KEYS)) -> DataFrame:
    """Current totals per group from a changelog of cumulative count updates.

    Totals never decrease, so the latest update of a group is the one whose
    counts are all largest: a per-group ``max`` of each count. It ignores the
    order in which updates arrive and any repeated update.
    """
    keys = list(keys)
    count_cols = ["flight_count"] + [c for c, _ in STATUS_COUNT_COLUMNS]
    return updates.groupBy(*keys).agg(*[F.max(c).cast("long").alias(c) for c in count_cols])
