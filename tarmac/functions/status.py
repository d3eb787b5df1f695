"""Column expressions for the four-class flight status and its display text.

Status rules, first match wins:

* 3 when ``cancelled`` or ``diverted`` equals 1;
* 2 when either delay reaches the major threshold;
* 1 when either delay reaches the minor threshold;
* 0 otherwise.

``delay_sign`` picks the delay convention. With ``-1`` a delay *at most*
``-threshold`` counts (early flights count as delayed: the default, kept so
that models trained with it stay comparable);
with ``+1`` a delay *at least* ``threshold`` counts (positive means late).
NULL and NaN delays never meet a condition, so the status is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.schemas import STATUS_TEXTS

NEGATIVE_DELAY_SIGN = -1
LATE_POSITIVE_SIGN = 1


def _finite(name: str) -> Column:
    """The delay column with NaN turned into NULL, so comparisons treat both alike."""
    c = F.col(name)
    return F.when(~F.isnan(c), c)


def _reaches(name: str, delay_sign: int, threshold: float) -> Column:
    c = _finite(name)
    return c <= F.lit(-threshold) if delay_sign < 0 else c >= F.lit(threshold)


def _status_case(values: list, delay_sign: int, minor: float, major: float,
                 arr: str, dep: str) -> Column:
    """One CASE over the rules, yielding ``values[k]`` for status k."""
    if delay_sign not in (-1, 1):
        raise ValueError("delay_sign must be -1 or +1")
    either_major = _reaches(arr, delay_sign, major) | _reaches(dep, delay_sign, major)
    either_minor = _reaches(arr, delay_sign, minor) | _reaches(dep, delay_sign, minor)
    return (
        F.when((F.col("cancelled") == 1) | (F.col("diverted") == 1), F.lit(values[3]))
        .when(either_major, F.lit(values[2]))
        .when(either_minor, F.lit(values[1]))
        .otherwise(F.lit(values[0]))
    )


def status_expr(delay_sign: int = NEGATIVE_DELAY_SIGN, minor: float = 15, major: float = 60,
                arr: str = "arrdelay", dep: str = "depdelay") -> Column:
    """Integer status 0..3 of a flight row."""
    return _status_case([0, 1, 2, 3], delay_sign, minor, major, arr, dep).cast("int")


def status_label_text_expr(delay_sign: int = NEGATIVE_DELAY_SIGN, minor: float = 15, major: float = 60,
                           arr: str = "arrdelay", dep: str = "depdelay") -> Column:
    """Display text of a flight row's status, computed by the same single CASE."""
    return _status_case(list(STATUS_TEXTS), delay_sign, minor, major, arr, dep)


def status_text_expr(code: Column | str) -> Column:
    """Display text of a status or prediction 0..3; any other value gives NULL."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for i, text in enumerate(STATUS_TEXTS):
        cond = c == F.lit(float(i))
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr
