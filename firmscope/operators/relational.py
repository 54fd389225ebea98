"""Projections, filters, predicates and keyed joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constraint_violations(df: DataFrame, rules: dict[str, tuple[Column, Column]],
                          keep: Sequence[str]) -> DataFrame:
    """One row per input row and broken rule ``value > bound``; a missing
    side never violates.  Output: rule, *keep, value, bound."""
    parts = []
    for name, (value, bound) in rules.items():
        parts.append(
            df.select(F.lit(name).alias("rule"), *keep,
                      value.cast("double").alias("value"), bound.cast("double").alias("bound"))
            .filter(F.col("value") > F.col("bound"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_contains(df: DataFrame, col: str, pattern: str, regex: bool = False) -> DataFrame:
    """Case-sensitive search; literal substring unless ``regex``."""
    c = F.col(col)
    cond = c.rlike(pattern) if regex else F.contains(c, F.lit(pattern))
    return df.filter(F.coalesce(cond, F.lit(False)))


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` equal to no row of ``right`` on ``on`` (default: all
    shared columns), NULL matching NULL.  Every copy of a matched row goes.

    The right side is deduplicated first, so a value repeated many times
    collapses map-side before the join shuffle."""
    on = list(on) if on is not None else [c for c in left.columns if c in set(right.columns)]
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on]).distinct()
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in on]
    return left.join(r, cond, "left_anti")


#: Size in memory up to which a table is sent to every executor, and what a row takes besides its values.
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 40


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only if the table's values are small enough together; a larger side is left
    to the planner's shuffle join.  One distributed sum over all rows finds the size."""
    row = F.lit(ROW_BYTES)
    for name, kind in df.dtypes:
        wide = kind == "string" or "<" in kind
        row = row + (F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) if wide else F.lit(8))
    size = df.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
