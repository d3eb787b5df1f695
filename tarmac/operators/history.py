"""The recent delay record of each flight's carrier, origin and route.

Flights are first reduced to one row per route and day, and per carrier and day.
Trailing sums run over those rows, and each flight then looks its own up, so no
task sorts the flights of a busy carrier or airport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.status import LATE_POSITIVE_SIGN, status_expr

#: How many days before a flight's own day count as recent.
HISTORY_DAYS = 28

HISTORY_COLUMNS: list[str] = [f"{group}_{measure}" for group in ("carrier", "origin", "route") for measure in ("flights", "disrupted_share")]


def flight_day() -> Column:
    """The flight's date as a day number; NULL if a part is missing or there is no such date."""
    text = F.concat(F.col("year").cast("string"), F.lit("-"), F.col("month").cast("string"), F.lit("-"), F.col("dayofmonth").cast("string"))
    return F.unix_date(text.try_cast("date"))


def _daily(dated: DataFrame, *keys: str) -> DataFrame:
    """Flights and disrupted flights per ``keys`` and day."""
    return (dated.where(F.col("_day").isNotNull()).groupBy(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_day").alias("_on"))
            .agg(F.count("*").alias("_flights"), F.count_if(status_expr(LATE_POSITIVE_SIGN) != 0).alias("_disrupted")))


def _recent(group: str, days: int, *keys: str) -> list[Column]:
    """Sums over the ``days`` before a daily row's own day, for rows that have all ``keys``."""
    window = Window.partitionBy(*keys).orderBy("_on").rangeBetween(-days, -1)
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    return [F.when(known, F.sum(c).over(window)).alias(f"_{group}{c}") for c in ("_flights", "_disrupted")]


def with_delay_history(flights: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """``flights`` with the six columns of ``HISTORY_COLUMNS``.

    They count the flights of the last ``days`` days with the same carrier, origin, and
    origin and destination, and give the share of those that were late, cancelled or
    diverted. A flight's own day never counts. Repeated rows count each time. A missing
    code or date matches nothing: the count is 0 and the share NULL, as it is without
    earlier flights. Columns of these names that ``flights`` already has are replaced.
    """
    dated = flights.drop(*HISTORY_COLUMNS).withColumn("_day", flight_day())
    daily = _daily(dated, "origin", "dest")
    # An airport has one row a day here, however many routes start there.
    airports = (daily.where("_origin IS NOT NULL").groupBy("_origin", "_on").agg(F.sum("_flights").alias("_flights"), F.sum("_disrupted").alias("_disrupted"))
                .select("_origin", "_on", *_recent("origin", days, "_origin")))
    routes = daily.select("_origin", "_dest", "_on", *_recent("route", days, "_origin", "_dest")).join(airports, ["_origin", "_on"], "left")
    carriers = (_daily(dated, "uniquecarrier").where("_uniquecarrier IS NOT NULL")
                .select("_uniquecarrier", F.col("_on").alias("_carrier_on"), *_recent("carrier", days, "_uniquecarrier")))
    found = (dated.join(routes, (F.col("_day") == F.col("_on")) & F.col("origin").eqNullSafe(F.col("_origin")) & F.col("dest").eqNullSafe(F.col("_dest")), "left")
             .join(carriers, (F.col("_day") == F.col("_carrier_on")) & (F.col("uniquecarrier") == F.col("_uniquecarrier")), "left"))
    history = []
    for group in ("carrier", "origin", "route"):
        count, disrupted = F.col(f"_{group}_flights"), F.col(f"_{group}_disrupted")
        history += [F.coalesce(count, F.lit(0)).cast("long").alias(f"{group}_flights"),
                    F.try_divide(disrupted.cast("double"), count).alias(f"{group}_disrupted_share")]
    return found.select(*(F.col(f"`{c}`") for c in dated.columns if c != "_day"), *history)
