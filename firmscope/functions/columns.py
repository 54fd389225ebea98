"""Null, NaN and infinity aware column expressions.

The panel treats NULL and NaN alike as missing.  Ratios and logs follow the
arithmetic of the original analysis: a nonzero number over zero is a signed
infinity, zero over zero is missing, and the log of zero is minus infinity,
so that zeros still rank lowest and get a size bin.  All expressions are
safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or NaN (NaN only exists for doubles)."""
    c = col_(c)
    return c.isNull() | F.isnan(c)


def is_present(c: str | Column) -> Column:
    return ~is_missing(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(~F.isnan(c), c)


def is_finite(c: str | Column) -> Column:
    """Present and neither +Inf nor -Inf."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def divide(num: str | Column, den: str | Column) -> Column:
    """num / den with x/0 = +-Inf by the sign of x and 0/0 = NULL."""
    n, d = col_(num), col_(den)
    return (
        F.when(is_missing(n) | is_missing(d), F.lit(None).cast("double"))
        .when((d == 0) & (n > 0), F.lit(POS_INF))
        .when((d == 0) & (n < 0), F.lit(NEG_INF))
        .when(d == 0, F.lit(None).cast("double"))
        .otherwise(F.try_divide(n.cast("double"), d.cast("double")))
    )


def log_or_neg_inf(c: str | Column) -> Column:
    """ln(x) for x > 0, -Inf for x = 0, NULL for negative or missing x."""
    c = col_(c)
    return (
        F.when(is_missing(c), F.lit(None).cast("double"))
        .when(c > 0, F.ln(c))
        .when(c == 0, F.lit(NEG_INF))
    )


def log1p_or_neg_inf(c: str | Column) -> Column:
    """ln(1 + x) for x > -1, -Inf for x = -1, NULL below -1 or if missing."""
    c = col_(c)
    return (
        F.when(is_missing(c), F.lit(None).cast("double"))
        .when(c > -1, F.log1p(c))
        .when(c == -1, F.lit(NEG_INF))
    )


def missing_in(df, name: str) -> Column:
    """``is_missing`` for a column of ``df``: NaN is only tested on floating
    columns, so text columns are never cast (which ANSI mode would reject)."""
    from pyspark.sql import types as T

    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return is_missing(name)
    return F.col(name).isNull()
