"""Per-group distinct counts and quantiles with bounded memory per group.

Quantiles use Greenwald-Khanna summaries (``percentile_approx``), mergeable
buffers that aggregate partially before the shuffle, so a hot group never
gathers its rows in one task.

Distinct counts are exact by default: ``count_distinct`` is planned as a
partial de-duplication on (group, value) followed by a count per group, so
the shuffles carry only distinct pairs. That is cheaper than a sketch when
the pairs are far fewer than the rows (aircraft per route, routes per
carrier), and it is exact for small groups, where Spark's HyperLogLog++ (which
has no sparse mode) can miss by a whole register collision. ``exact=False``
switches to the sketch for value domains too large to de-duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 2% keeps five
# standard errors inside a 10% error budget at ~3 KB of registers per group.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketches: rank error at most n / 1,000, a tenth
# of a 1% budget. The summary grows with this number for every group held by
# every task, so it is kept no larger than the budget needs.
QUANTILE_ACCURACY = 1000


def distinct_per_group(df: DataFrame, keys: list[str], value, exact: bool = True,
                       rsd: float = DISTINCT_RSD, count_name: str = "rows",
                       distinct_name: str = "distinct") -> DataFrame:
    """Row count and the number of distinct non-NULL ``value`` per group."""
    v = F.col(value) if isinstance(value, str) else value
    distinct = F.count_distinct(v) if exact else F.approx_count_distinct(v, rsd)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias(count_name),
        distinct.cast("long").alias(distinct_name),
    )


def approx_quantiles_per_group(df: DataFrame, keys: list[str], value: str,
                               quantiles: dict[str, float],
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count ``n`` of non-NULL, non-NaN ``value`` and estimated quantiles per group.

    Groups whose values are all missing keep their row with ``n = 0`` and
    NULL quantiles, because invalid values are masked rather than filtered.
    """
    c = F.col(value)
    valid = c.isNotNull() & ~F.isnan(c)
    masked = F.when(valid, c)
    probs = list(quantiles.values())
    out = df.groupBy(*keys).agg(
        F.count_if(valid).cast("long").alias("n"),
        F.percentile_approx(masked, probs, accuracy).alias("_q"),
    )
    return out.select(*keys, "n", *[
        F.col("_q").getItem(i).cast("double").alias(name) for i, name in enumerate(quantiles)
    ])
