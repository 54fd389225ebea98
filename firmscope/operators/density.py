"""The data behind density plots, scatter plots and pair plots, as tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.operators.ranking import exact_quantiles

#: Bandwidths beyond which a kernel is below 1e-17 of its peak.
KERNEL_REACH = 9.0
#: Moments per cell.  Values lie within half a bandwidth of their cell's centre, so what the series
#: leaves out of each kernel is below 0.5^k / sqrt(k!), or 4e-12 of its peak.
MOMENTS = 16


def bandwidth(sd: float, iqr: float, n: int) -> float:
    """0.9 * min(sd, IQR / 1.34) * n^(-1/5); sd alone when IQR is 0."""
    spread = sd if iqr == 0 else min(sd, iqr / 1.34)
    return 0.9 * spread * n ** (-0.2)


def kernel_density(df: DataFrame, col: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min - 3h to max + 3h.

    A fast Gauss transform: values are summed up as moments around the centres of cells one bandwidth
    wide, and each cell adds a Hermite series of them to the grid points in reach.  So a value costs
    the same however many points there are, and only cells are spread over the grid.  Without values,
    or without spread, the result is empty."""
    vals = df.select(F.col(col).alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("sd"),
                     F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = stats["n"]
    if not n or not stats["sd"]:
        return df.sparkSession.createDataFrame([], "point int, x double, density double")
    q = {r["p"]: r["v"] for r in exact_quantiles(vals, "v", [0.25, 0.75]).collect()}
    h = bandwidth(stats["sd"], q[0.75] - q[0.25], n)
    start, end = stats["lo"] - 3 * h, stats["hi"] + 3 * h
    step = (end - start) / (points - 1)

    cell = F.floor((F.col("v") - F.lit(stats["lo"])) / h)
    centre = F.lit(stats["lo"]) + (cell + 0.5) * F.lit(h)
    placed = vals.select(centre.alias("centre"), ((F.col("v") - centre) / h).alias("u"))
    powers = [F.lit(1.0)]
    for _ in range(MOMENTS - 1):
        powers.append(powers[-1] * F.col("u"))
    cells = placed.groupBy("centre").agg(*[F.sum(p / math.factorial(k)).alias(f"m{k}") for k, p in enumerate(powers)])

    first = F.greatest(F.lit(0), F.ceil((F.col("centre") - KERNEL_REACH * h - start) / step))
    last = F.least(F.lit(points - 1), F.floor((F.col("centre") + KERNEL_REACH * h - start) / step))
    moments = F.array(*[f"m{k}" for k in range(MOMENTS)]).alias("moments")
    spread = cells.where(first <= last).select("centre", moments, F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("i"))
    spread = spread.withColumn("t", (F.lit(start) + F.col("i") * F.lit(step) - F.col("centre")) / h)
    zero, one = F.lit(0.0), F.lit(1.0)
    # He(k+1) = t He(k) - k He(k-1), from He(0) = 1.
    series = F.aggregate(
        "moments", F.struct(zero.alias("before"), one.alias("now"), zero.alias("k"), zero.alias("sum")),
        lambda at, m: F.struct(at["now"].alias("before"), (F.col("t") * at["now"] - at["k"] * at["before"]).alias("now"),
                               (at["k"] + 1).alias("k"), (at["sum"] + m * at["now"]).alias("sum")),
        lambda at: at["sum"])
    kernel = series * F.exp(-F.col("t") * F.col("t") / 2) / math.sqrt(2 * math.pi)
    sums = spread.select("i", kernel.alias("s")).groupBy("i").agg(F.sum("s").alias("s"))
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("i"))
    out = grid.join(sums, "i", "left")
    return out.select(
        (F.col("i") + 1).cast("int").alias("point"),
        (F.lit(start) + F.col("i") * F.lit(step)).alias("x"),
        (F.greatest(F.coalesce(F.col("s"), zero), zero) / F.lit(n * h)).alias("density"),
    )


def equal_width_bin(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of equal width from lo to hi; the maximum goes to the
    last bin, and a constant axis puts everything in bin 1."""
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    w = (hi - lo) / bins
    # least() skips NULL, so a missing value is kept missing explicitly.
    return F.when(v.isNotNull(),
                  F.least(F.floor((v - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins))).cast("int")


def scatter_bins(df: DataFrame, x: str, y: str, bins: int, hue: str | None = None) -> DataFrame:
    """Counts per (hue, x_bin, y_bin) cell of a bins x bins grid over the
    joint range of the rows with both values."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    r = rows.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    keys = ([hue] if hue else [])
    binned = rows.select(*keys, equal_width_bin(F.col(x), r[0], r[1], bins).alias("x_bin"),
                         equal_width_bin(F.col(y), r[2], r[3], bins).alias("y_bin"))
    return binned.groupBy(*keys, "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def pair_histograms(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """2-D counts for every ordered pair of distinct columns and 1-D counts
    on the diagonal, each column binned over its own range; one pass."""
    cols = list(cols)
    r = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
               *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    binned = df.select(*[equal_width_bin(F.col(c), r[f"lo{i}"], r[f"hi{i}"], bins).alias(f"b{i}")
                         if r[f"lo{i}"] is not None else F.lit(None).cast("int").alias(f"b{i}")
                         for i, c in enumerate(cols)])
    cells = F.array(*[
        F.struct(F.lit(cx).alias("col_x"), F.lit(cy).alias("col_y"),
                 F.col(f"b{i}").alias("x_bin"), F.col(f"b{j}").alias("y_bin"))
        for i, cx in enumerate(cols) for j, cy in enumerate(cols)
    ])
    long = binned.select(F.inline(cells)).filter(
        F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy("col_x", "col_y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and row count for every ordered pair, in one aggregate;
    NULL when either column is constant, 1 on the diagonal otherwise."""
    cols = list(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.var_samp(c).alias(f"v{i}") for i, c in enumerate(cols)]
    aggs += [F.corr(a, b).alias(f"r{i}_{j}") for i, a in enumerate(cols)
             for j, b in enumerate(cols) if i < j]
    row = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col(f"v{i}") > 0) & (F.col(f"v{j}") > 0)
            r = F.lit(1.0) if i == j else F.col(f"r{min(i, j)}_{max(i, j)}")
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                  F.when(ok, r).cast("double").alias("r"),
                                  F.col("n").cast("bigint").alias("n")))
    return row.select(F.inline(F.array(*pairs)))
