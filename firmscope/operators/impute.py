"""Gap filling from constants, the entity's own history and peer groups.

All statistics are aggregates joined back (see ``groups``); one aggregate
serves every column filled by the same grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.columns import divide, is_finite, is_missing, missing_in
from firmscope.operators.groups import attach_group_stats


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Missing (NULL or NaN) becomes the given constant."""
    return df.withColumns(
        {c: F.when(missing_in(df, c), F.lit(v)).otherwise(F.col(c)).cast(df.schema[c].dataType)
         for c, v in values.items()}
    )


def fill_invalid(df: DataFrame, col: str, invalid: Column, value: object,
                 out: str | None = None) -> DataFrame:
    """Missing or invalid values become a constant."""
    return df.withColumn(
        out or col, F.when(is_missing(col) | invalid, F.lit(value)).otherwise(F.col(col))
    )


def impute_entity_mean(df: DataFrame, cols: Sequence[str], entity: str | Sequence[str],
                       mean_names: dict[str, str] | None = None,
                       out_names: dict[str, str] | None = None) -> DataFrame:
    """Missing values become the mean of the column over the entity's rows,
    every period and every copy counted; an entity with no value stays
    missing.  All columns share one aggregate and one join."""
    by = [entity] if isinstance(entity, str) else list(entity)
    mean_names = mean_names or {c: f"_mean_{c}" for c in cols}
    out_names = out_names or {c: c for c in cols}
    with_means = attach_group_stats(df, by, {mean_names[c]: F.avg(c) for c in cols})
    filled = with_means.withColumns(
        {out_names[c]: F.coalesce(F.col(c), F.col(mean_names[c])) for c in cols}
    )
    hidden = [m for m in mean_names.values() if m.startswith("_mean_")]
    return filled.drop(*hidden)


def impute_peer_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                     mean_names: dict[str, str] | None = None,
                     out_names: dict[str, str] | None = None) -> DataFrame:
    """Missing values become the mean of the peer group; a missing group
    key is a group of its own."""
    return impute_entity_mean(df, cols, list(by), mean_names, out_names)


def impute_by_ratio(df: DataFrame, col: str, base: str, by: Sequence[str],
                    ratio_name: str, mean_name: str, out: str | None = None) -> DataFrame:
    """Missing ``col`` becomes ``base`` times the group's mean of finite row
    ratios ``col / base`` (a mean of ratios, not a ratio of sums)."""
    df = df.withColumn(ratio_name, divide(col, base))
    finite_ratio = F.when(is_finite(ratio_name), F.col(ratio_name))
    df = attach_group_stats(df, by, {mean_name: F.avg(finite_ratio)})
    return df.withColumn(
        out or col, F.coalesce(F.col(col), F.col(base) * F.col(mean_name))
    )


def impute_invalid_mean(df: DataFrame, col: str, invalid: Column, by: Sequence[str],
                        mean_name: str, out: str | None = None,
                        exclude_invalid: bool = False) -> DataFrame:
    """Missing or invalid values become the group mean.  By default the mean
    includes the invalid values being replaced, as the original recipe does;
    ``exclude_invalid`` leaves them out."""
    src = F.when(~invalid, F.col(col)) if exclude_invalid else F.col(col)
    df = attach_group_stats(df, by, {mean_name: F.avg(src)})
    bad = is_missing(col) | F.coalesce(invalid, F.lit(False))
    return df.withColumn(out or col, F.when(bad, F.col(mean_name)).otherwise(F.col(col)))


def cap_at_column(df: DataFrame, col: str, bound: Column, out: str | None = None) -> DataFrame:
    """``bound`` where ``col > bound``, ``col`` where ``col <= bound``, NULL if
    either side is missing (unlike ``least``, which skips NULL)."""
    c = F.col(col)
    return df.withColumn(out or col, F.when(c > bound, bound).when(c <= bound, c))
