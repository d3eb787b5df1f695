"""Row and column preparation of flight tables.

Every function is a lazy ``DataFrame -> DataFrame`` step, so Catalyst prunes
columns and pushes filters down to the scan of whatever source feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.split import keyed_split_expr
from tarmac.functions.status import NEGATIVE_DELAY_SIGN, status_expr
from tarmac.schemas import SCHEDULE_FIELDS, SOURCE_ROW


def schedule_complete() -> Column:
    """True when all nine schedule fields are non-NULL: the row can be scored."""
    ok = F.col(SCHEDULE_FIELDS[0]).isNotNull()
    for c in SCHEDULE_FIELDS[1:]:
        ok = ok & F.col(c).isNotNull()
    return ok


def drop_leading_column(df: DataFrame) -> DataFrame:
    """Drop the first column by position (the export's unnamed row number)."""
    return df.select(*[F.col(f"`{c}`") for c in df.columns[1:]])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its lower-case form."""
    return df.toDF(*[c.lower() for c in df.columns])


def select_schedule(df: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """The nine schedule fields, after any ``keep`` columns."""
    return df.select(*keep, *SCHEDULE_FIELDS)


def label_status(df: DataFrame, delay_sign: int = NEGATIVE_DELAY_SIGN, minor: float = 15,
                 major: float = 60, name: str = "status") -> DataFrame:
    """Add the integer status label 0..3 (see :mod:`tarmac.functions.status`)."""
    return df.withColumn(name, status_expr(delay_sign, minor, major))


def drop_non_features(df: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Keep only ``keep`` columns, the nine schedule fields and ``status``."""
    return df.select(*keep, *SCHEDULE_FIELDS, "status")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL or NaN in ``subset`` (all columns when None).

    Written as one ``IS NOT NULL`` conjunct per column (plus ``NOT isnan`` for
    floating columns) rather than ``na.drop``, so the NULL tests reach the
    Parquet scan as pushed filters.
    """
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in subset or df.columns:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.filter(cond)


def training_table(flights: DataFrame, delay_sign: int = NEGATIVE_DELAY_SIGN,
                   keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Label first, then keep the schedule and label, then drop incomplete rows.

    Labelling before dropping keeps a cancelled flight whose delays are NULL.
    """
    labelled = label_status(flights, delay_sign)
    slim = drop_non_features(labelled, keep)
    return drop_incomplete(slim, subset=SCHEDULE_FIELDS + ["status"])


def with_split(df: DataFrame, key: str = SOURCE_ROW, seed: int = 42,
               train_fraction: float = 0.8, name: str = "is_train") -> DataFrame:
    """Add the repeatable training-split flag computed from ``key``."""
    return df.withColumn(name, keyed_split_expr(key, seed, train_fraction))


def split(df: DataFrame, train: float = 0.8, seed: int = 42,
          key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Training and test frames.

    With ``key`` the split is a hash of that column and does not depend on
    partitioning; without it rows are drawn independently (``randomSplit``).
    """
    if key is None:
        a, b = df.randomSplit([train, 1.0 - train], seed=seed)
        return a, b
    flagged = with_split(df, key, seed, train, "_is_train")
    return (flagged.filter("_is_train").drop("_is_train"),
            flagged.filter(~F.col("_is_train")).drop("_is_train"))
