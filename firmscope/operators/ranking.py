"""Exact ranks, tiles, running sums and quantiles without a hot task.

A window partitioned by a skewed key (or by nothing at all) sends a whole
group to one task.  Here every rank is computed in three balanced steps:

1. range-partition on ``(by, order, tiebreak)``; the sampled range bounds
   split even a group that holds a third of all rows across tasks, and the
   partition index is recorded next to each row;
2. running sums within each (partition, group) slice, written to the shared
   checkpoint folder so that the partition index stays fixed if an executor
   is lost;
3. per-(group, partition) totals -- at most one row per group and
   partition -- give each slice its offset, joined back on
   ``(group, partition)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmscope.operators.relational import broadcast_if_small
from firmscope.session import work_path

_PID = "_rk_pid"


def _materialize(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    weights: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``cum_<w>`` (inclusive running sum in ``order`` within ``by``) and
    ``tot_<w>`` (group total) for every weight.  ``order`` must be a total
    order (end it with a unique tiebreak column)."""
    by = list(by)
    wcols = {f"_w_{k}": v for k, v in weights.items()}
    staged = df.withColumns(wcols)
    keys = [*[F.col(b) for b in by], *order]
    # Without an explicit count, adaptive execution sizes the range
    # partitions; merged partitions stay contiguous ranges, so the recorded
    # partition index still follows the sort order.
    ranged = (staged.repartitionByRange(num_partitions, *keys) if num_partitions
              else staged.repartitionByRange(*keys))
    ranged = ranged.withColumn(_PID, F.spark_partition_id())
    local_w = (
        Window.partitionBy(_PID, *by).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumns({f"_loc_{k}": F.sum(f"_w_{k}").over(local_w) for k in weights})
    local = _materialize(local, "ranked")

    slices = local.groupBy(*by, _PID).agg(*[F.sum(f"_w_{k}").alias(f"_s_{k}") for k in weights])
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = slices.select(
        *[F.col(b).alias(f"_ob_{b}") for b in by], F.col(_PID).alias("_ob_pid"),
        *[F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in weights],
        *[F.sum(f"_s_{k}").over(whole).alias(f"tot_{k}") for k in weights],
    )
    keys = [F.col(b).eqNullSafe(F.col(f"_ob_{b}")) for b in by] + [F.col(_PID) == F.col("_ob_pid")]
    joined = local.join(offsets, keys, "inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_o_{k}") + F.col(f"_loc_{k}")).alias(f"cum_{k}") for k in weights],
        *[F.col(f"tot_{k}") for k in weights],
    )
    return out


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    num_partitions: int | None = None,
    rank_col: str = "_rank",
    size_col: str = "_m",
) -> DataFrame:
    """0-based position of each row within its ``by`` group in ``order``
    (a total order), plus the group size."""
    out = running_sums(df, by, order, {"one": F.lit(1).cast("bigint")}, num_partitions)
    return out.withColumn(rank_col, F.col("cum_one") - 1).withColumnRenamed(
        "tot_one", size_col).drop("cum_one")


def tile_of(rank: Column, size: Column, n: int) -> Column:
    """Equal-count tile 1..n of a 0-based rank among ``size`` rows: the first
    ``size mod n`` tiles hold one row more than the rest."""
    q = F.floor(size / F.lit(n))
    rem = size - q * n
    big = rem * (q + 1)
    return F.when(
        rank < big, F.floor(rank / (q + 1)) + 1
    ).otherwise(rem + F.floor((rank - big) / F.when(q > 0, q)) + 1).cast("int")


def ntile_by_rank(
    df: DataFrame,
    value: str,
    n: int,
    by: Sequence[str],
    order_after: Sequence[str],
    out_col: str,
    tiebreak: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``ntile(n)`` over ``value`` ascending (then ``order_after``) within
    ``by``; rows with a NULL value get a NULL tile and are not counted."""
    order = [F.col(value).asc()] + [F.col(c).asc_nulls_first() for c in order_after]
    if tiebreak:
        order.append(F.col(tiebreak).asc())
    present = df.filter(F.col(value).isNotNull())
    absent = df.filter(F.col(value).isNull()).withColumn(out_col, F.lit(None).cast("int"))
    ranked = rank_within(present, by, order, num_partitions)
    tiled = ranked.withColumn(out_col, tile_of(F.col("_rank"), F.col("_m"), n)).drop("_rank", "_m")
    return tiled.unionByName(absent)


def exact_quantiles_by_rank(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Quantiles with linear interpolation at position p(m-1) of the sorted
    present values, per group, by ranking the distinct values with their
    counts.  Returns ``(*by, p, value, n)``.

    A value repeated in half of all rows is one row of the ranking, and only
    the order statistics next to each position leave it, so no task ever
    holds a whole group."""
    by = list(by)
    present = df.select(*by, value).filter(F.col(value).isNotNull())
    counts = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_sums(counts, by, [F.col(value).asc()], {"c": F.col("_c")}, num_partitions)
    first, last = F.col("cum_c") - F.col("_c"), F.col("cum_c") - 1

    def covers(p: Column) -> Column:
        pos = p * (F.col("tot_c") - 1)
        return F.floor(pos).between(first, last) | F.ceil(pos).between(first, last)

    ps = F.array(*[F.lit(float(p)) for p in probs])
    hits = ranked.select(*by, value, "tot_c", F.explode(F.filter(ps, covers)).alias("p"))
    agg = hits.groupBy(*by, "p").agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.first("tot_c").alias("n"))
    pos = F.col("p") * (F.col("n") - 1)
    return agg.select(
        *by, "p",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.col("_lo") + (pos - F.floor(pos)) * (F.col("_hi") - F.col("_lo"))).alias(value),
        F.col("n").cast("bigint").alias("n"),
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    num_partitions: int | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles with linear interpolation at position p(m-1) of the sorted
    present values, per group.  Returns ``(*by, p, value, n)``.

    Sorting a whole column to read a few order statistics is wasteful, so
    they are selected instead:

    1. one ``percentile_approx`` aggregate brackets each position between
       two observed values ``lo`` and ``hi`` (a few ``1/accuracy`` of the
       group apart in rank); the brackets are written, so that a retried
       task sees the same ones;
    2. one scan counts, per group and p, the values below ``lo``, equal to
       ``lo``, strictly inside and equal to ``hi`` -- counts rather than
       rows, so even a value repeated in a third of the group costs nothing;
    3. only the values strictly inside a bracket are ranked (with the
       distributed ranking helper), and the two order statistics next to
       each position are read off.

    If a bracket misses its position (the sketch's error bound is not a
    promise this code relies on), the result comes from ranking the distinct
    values instead, so it is exact either way."""
    by = list(by)
    ps = [float(p) for p in probs]
    k = len(ps)
    spark = df.sparkSession
    present = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    half = 3.0 / accuracy
    edges = [max(0.0, p - half) for p in ps] + [min(1.0, p + half) for p in ps]
    sketch = present.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_e"))
    brackets = sketch.select(
        *[F.col(b).alias(f"_g_{b}") for b in by], "_n",
        *[F.col("_e")[i].alias(f"_lo{i}") for i in range(k)],
        *[F.col("_e")[k + i].alias(f"_hi{i}") for i in range(k)])
    if by:
        path = work_path(spark, "quantile_brackets")
        brackets.write.mode("errorifexists").parquet(path)
        brackets = spark.read.parquet(path)
        cond = [F.col(b).eqNullSafe(F.col(f"_g_{b}")) for b in by]
        joined = present.join(broadcast_if_small(brackets), cond, "inner")
    else:
        # One group: its 2k + 1 numbers become literals of the plan.
        row = brackets.first()
        joined = present.select("_v", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name)
                                        for f in brackets.schema])

    v = F.col("_v")
    stats = joined.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        *[F.first(f"_lo{i}").alias(f"_lo{i}") for i in range(k)],
        *[F.first(f"_hi{i}").alias(f"_hi{i}") for i in range(k)],
        *[F.count_if(v < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(k)],
        *[F.count_if(v == F.col(f"_lo{i}")).alias(f"_eqlo{i}") for i in range(k)],
        *[F.count_if((v > F.col(f"_lo{i}")) & (v < F.col(f"_hi{i}"))).alias(f"_in{i}")
          for i in range(k)],
        *[F.count_if((v == F.col(f"_hi{i}")) & (F.col(f"_hi{i}") != F.col(f"_lo{i}")))
          .alias(f"_eqhi{i}") for i in range(k)],
    ).filter(F.col("_n").isNotNull())
    per_p = stats.select(*by, "_n", F.inline(F.array(*[F.struct(
        F.lit(i).alias("_i"), F.lit(p).alias("p"), F.col(f"_lo{i}").alias("_lo"),
        F.col(f"_hi{i}").alias("_hi"), F.col(f"_below{i}").alias("_below"),
        F.col(f"_eqlo{i}").alias("_eqlo"), F.col(f"_in{i}").alias("_in"),
        F.col(f"_eqhi{i}").alias("_eqhi")) for i, p in enumerate(ps)])))
    pos = F.col("p") * (F.col("_n") - 1)
    per_p = per_p.withColumns({"_t0": F.floor(pos) - F.col("_below"),
                               "_t1": F.ceil(pos) - F.col("_below")})
    covered = F.col("_eqlo") + F.col("_in") + F.col("_eqhi")
    missed = (F.col("_t0") < 0) | (F.col("_t1") >= covered)
    path = work_path(spark, "quantile_counts")
    per_p.withColumn("_missed", missed).write.mode("errorifexists").parquet(path)
    per_p = spark.read.parquet(path)
    if per_p.filter(F.col("_missed")).take(1):
        return exact_quantiles_by_rank(df, value, probs, by, num_partitions)

    # Values strictly inside a bracket, ranked within (group, p).
    inside = joined.select(*by, "_v", F.explode(F.filter(
        F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"_lo{i}").alias("lo"),
                           F.col(f"_hi{i}").alias("hi")) for i in range(k)]),
        lambda b: (v > b["lo"]) & (v < b["hi"]))).alias("_b")).select(
        *by, "_v", F.col("_b.i").alias("_i"))
    ranked = rank_within(inside, [*by, "_i"], [F.col("_v").asc()], num_partitions)
    targets = per_p.select(*[F.col(b).alias(f"_k_{b}") for b in by], F.col("_i").alias("_k_i"),
                           (F.col("_t0") - F.col("_eqlo")).alias("_r0"),
                           (F.col("_t1") - F.col("_eqlo")).alias("_r1"))
    tcond = [F.col(b).eqNullSafe(F.col(f"_k_{b}")) for b in by] + [F.col("_i") == F.col("_k_i")]
    picked = ranked.join(targets, tcond, "inner").filter(
        (F.col("_rank") == F.col("_r0")) | (F.col("_rank") == F.col("_r1"))).groupBy(
        *by, "_i").agg(
        F.max(F.when(F.col("_rank") == F.col("_r0"), F.col("_v"))).alias("_in0"),
        F.max(F.when(F.col("_rank") == F.col("_r1"), F.col("_v"))).alias("_in1"))
    pcond = [per_p[b].eqNullSafe(picked[b]) for b in by] + [per_p["_i"] == picked["_i"]]
    full = per_p.join(picked, pcond, "left").select(
        *[per_p[b] for b in by], per_p["_i"], "p", "_n", "_lo", "_hi", "_eqlo", "_in", "_t0", "_t1",
        "_in0", "_in1")

    def at(t: str, inner: str) -> Column:
        return (F.when(F.col(t) < F.col("_eqlo"), F.col("_lo"))
                .when(F.col(t) < F.col("_eqlo") + F.col("_in"), F.col(inner))
                .otherwise(F.col("_hi")))

    lo_v, hi_v = at("_t0", "_in0"), at("_t1", "_in1")
    frac = pos - F.floor(pos)
    return full.select(
        *by, "p",
        F.when(lo_v == hi_v, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(value),
        F.col("_n").cast("bigint").alias("n"),
    )


def ntiles_by_rank(
    df: DataFrame,
    values: dict[str, str],
    n: int,
    by: Sequence[str],
    tiebreak: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Several ``ntile(n)`` columns (``out: value``) in one ranking pass.

    Only a narrow ``(tiebreak, by, which, value)`` table is unpivoted and
    ranked; the tiles come back to the wide rows with one join on the
    unique ``tiebreak``.  A NULL value gets a NULL tile."""
    by = list(by)
    narrow = df.select(tiebreak, *by, *[F.col(v).cast("double").alias(v) for v in values.values()])
    long = narrow.unpivot([tiebreak, *by], list(values.values()), "_which", "_v").filter(
        F.col("_v").isNotNull())
    ranked = rank_within(long, ["_which", *by], [F.col("_v").asc(), F.col(tiebreak).asc()],
                         num_partitions)
    tiled = ranked.withColumn("_t", tile_of(F.col("_rank"), F.col("_m"), n))
    wide = tiled.groupBy(tiebreak).agg(
        *[F.max(F.when(F.col("_which") == v, F.col("_t"))).alias(out) for out, v in values.items()])
    return df.drop(*[o for o in values if o in df.columns]).join(wide, tiebreak, "left")
