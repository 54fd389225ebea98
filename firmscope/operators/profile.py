"""Profiling: per-column summaries, counts, shapes and frequency tables.

Per-column statistics are computed in one aggregate over all columns and
reshaped with ``inline`` afterwards, so a wide table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.columns import missing_in
from firmscope.operators.ranking import exact_quantiles, rank_within


def _long(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot to ``(column, value double)``, one row per row and column."""
    prepared = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return prepared.unpivot([], list(cols), name, value)


def summarize_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True,
                      accuracy: int = 10000) -> DataFrame:
    """One row per column: n_present, n_missing, min, q1, median, mean, q3,
    max, sd.  NULL and NaN are missing.  Quartiles interpolate linearly at
    position p(n-1); ``exact=False`` uses ``percentile_approx`` instead of the
    distributed ranking."""
    cols = list(cols)
    long = _long(df, cols).withColumn(
        "value", F.when(~F.isnan("value"), F.col("value")))
    basic = long.groupBy("column").agg(
        F.count("value").alias("n_present"),
        F.count_if(F.col("value").isNull()).alias("n_missing"),
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.max("value").alias("max"),
        F.stddev_samp("value").alias("sd"),
    )
    probs = [0.25, 0.5, 0.75]
    if exact:
        q = exact_quantiles(long, "value", probs, by=["column"])
        quart = q.groupBy("column").agg(
            *[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name)
              for p, name in zip(probs, ["q1", "median", "q3"])])
    else:
        quart = long.groupBy("column").agg(
            F.percentile_approx("value", probs, accuracy).alias("_q")
        ).select("column", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    out = basic.join(quart, "column", "left")
    return out.select(
        "column", "n_present", "n_missing", "min", "q1", "median", "mean", "q3", "max", "sd")


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None,
                   blank_text: Sequence[str] = ()) -> DataFrame:
    """One row per column: n_rows, n_present, n_missing.  NULL and NaN are
    missing; so is empty or blank text in ``blank_text`` columns."""
    cols = list(cols) if cols is not None else list(df.columns)

    def miss(c: str) -> Column:
        m = missing_in(df, c)
        if c in blank_text:
            m = m | F.regexp_like(F.col(c), F.lit(r"(?U)^\s*$"))
        return m

    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(miss(c)).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing"))
                      for i, c in enumerate(cols)])
    return agg.select(F.col("_n").alias("n_rows"), F.inline(pairs)).select(
        "column", "n_rows", (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
        "n_missing")


def negative_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: how many present values are below zero."""
    agg = df.agg(*[F.count_if(F.col(c) < 0).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"),
                               F.col(f"_n{i}").cast("bigint").alias("n_negative"))
                      for i, c in enumerate(cols)])
    return agg.select(F.inline(pairs))


def table_shape(df: DataFrame, entity: str) -> DataFrame:
    """Rows, columns and distinct entities in one row."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count_distinct(entity).alias("n_firms"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct()


def value_counts(df: DataFrame, col: str, count_name: str = "n_rows") -> DataFrame:
    """Frequency of each value of ``col`` (NULL included as its own value),
    ranked most frequent first, ties by value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    ranked = rank_within(counts, [], [F.col(count_name).desc(), F.col(col).asc_nulls_last()])
    return ranked.select(col, count_name, (F.col("_rank") + 1).cast("int").alias("rank"))


def group_size_histogram(df: DataFrame, entity: str, counted: str) -> DataFrame:
    """How many entities have k non-null ``counted`` values, for each k."""
    sizes = df.groupBy(entity).agg(F.count(counted).alias("k"))
    return sizes.groupBy("k").agg(F.count(F.lit(1)).alias("n_firms"))


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str],
                    take: Sequence[str], count_name: str | None = None) -> DataFrame:
    """The first row of each group by ``order`` (ascending, NULLs first), as an
    aggregate: ``min`` of a struct is combined map-side, so a huge group
    never lands in one task."""
    key = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_t_{c}") for c in take])
    aggs = [F.min(key).alias("_first")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    g = df.groupBy(*by).agg(*aggs)
    return g.select(*by, *[F.col(f"_first._t_{c}").alias(c) for c in take],
                    *([count_name] if count_name else []))


def approximate_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                          by: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Quantiles from ``percentile_approx`` (rank error about 1/accuracy, an
    observed value) with the exact present count, one row per group and p."""
    ps = [float(p) for p in probs]
    g = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, ps, accuracy).alias("_q"),
        F.count(value).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("_q").alias("value"))
    return g.select(*by, F.inline(pairs), "n")


def approximate_distinct(df: DataFrame, col: str, by: Sequence[str], rsd: float = 0.01,
                         distinct_name: str = "n_distinct", rows_name: str = "n_rows") -> DataFrame:
    """HyperLogLog++ distinct count (relative standard deviation ``rsd``)
    with the exact row count, per group."""
    return df.groupBy(*by).agg(
        F.approx_count_distinct(col, rsd).alias(distinct_name),
        F.count(F.lit(1)).alias(rows_name),
    )
