"""Row-wise features: ratios, logs, dummies and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.columns import divide, is_present, log1p_or_neg_inf, log_or_neg_inf


def ratio_features(df: DataFrame, ratios: dict[str, tuple[str | Column, str | Column]]) -> DataFrame:
    """``name = num / den`` with signed infinities for x/0 and NULL for 0/0."""
    return df.withColumns({n: divide(a, b) for n, (a, b) in ratios.items()})


def log_transform(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """``out = ln(src)``; zero gives -Inf, negatives NULL."""
    return df.withColumns({o: log_or_neg_inf(s) for o, s in cols.items()})


def log1p_transform(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """``out = ln(1 + src)``; -1 gives -Inf, below -1 NULL."""
    return df.withColumns({o: log1p_or_neg_inf(s) for o, s in cols.items()})


MAX_LEVELS = 1000


def levels_of(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> list[str]:
    """Sorted distinct non-null values of a categorical column, refusing a
    column with more levels than a dummy encoding can carry."""
    rows = df.select(col).distinct().filter(F.col(col).isNotNull()).limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return sorted(r[0] for r in rows)


def one_hot(df: DataFrame, col: str, levels: Sequence[str] | None = None) -> DataFrame:
    """One 0/1 column per level, named column + level."""
    levels = list(levels) if levels is not None else levels_of(df, col)
    return df.withColumns(
        {f"{col}{lv}": (F.coalesce(F.col(col) == F.lit(lv), F.lit(False))).cast("int")
         for lv in levels}
    )


def threshold_label(value: str | Column, cutoff: Column, inclusive: bool = False,
                    labels: tuple[object, object] = (0, 1)) -> Column:
    """``labels[1]`` when value > cutoff (>= if inclusive), else ``labels[0]``."""
    v = F.col(value) if isinstance(value, str) else value
    hit = v >= cutoff if inclusive else v > cutoff
    return F.when(hit, F.lit(labels[1])).otherwise(F.lit(labels[0]))


def presence_label(col: str | Column) -> Column:
    """1 when the value is present (not NULL, not NaN), else 0."""
    return is_present(col).cast("int")
