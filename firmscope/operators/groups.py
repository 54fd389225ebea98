"""Group statistics attached back to every row.

A window partitioned by the group would gather a whole group -- one parent
filer holds a tenth of the panel -- into a single task.  Instead, every
statistic is a partial (map-side combined) aggregate joined back on the
group key with NULL-safe equality.  The aggregate is written, and broadcast
when its measured size is small, so that the rows stay where they are.
Otherwise adaptive execution splits skewed join partitions on the row side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.operators.relational import broadcast_if_small
from firmscope.session import work_path


def attach_group_stats(df: DataFrame, by: Sequence[str], stats: dict[str, Column],
                       source: DataFrame | None = None) -> DataFrame:
    """Add each aggregate ``stats[name]`` over the row's ``by`` group,
    aggregated over ``source`` (default ``df``).  Taking several statistics
    from one materialised source keeps each aggregate's plan short instead
    of repeating every earlier join."""
    by = list(by)
    agg = (source if source is not None else df).groupBy(*by).agg(
        *[e.alias(n) for n, e in stats.items()])
    path = work_path(df.sparkSession, "group_stats")
    agg.select(*[F.col(b).alias(f"_g_{b}") for b in by], *stats.keys()).write.parquet(path)
    agg = broadcast_if_small(df.sparkSession.read.parquet(path))
    base = df.drop(*[n for n in stats if n in df.columns])
    cond = [base[b].eqNullSafe(agg[f"_g_{b}"]) for b in by]
    return base.join(agg, cond, "left").drop(*[f"_g_{b}" for b in by])


def attach_group_mean(df: DataFrame, cols: dict[str, Column | str], by: Sequence[str]) -> DataFrame:
    """``out = mean(expr)`` over the row's group for each ``out: expr``."""
    return attach_group_stats(
        df, by, {o: F.avg(F.col(e) if isinstance(e, str) else e) for o, e in cols.items()}
    )


#: Share of all rows from which on a group is spread over all tasks.
HOT_SHARE = 0.001


def attach_skewed_group_stats(df: DataFrame, by: Sequence[str], stats: dict[str, Column],
                              source: DataFrame | None = None) -> DataFrame:
    """``attach_group_stats`` for groups of which a few may hold most rows.

    Groups with more than ``HOT_SHARE`` of all rows, of which there are at most ``1 / HOT_SHARE``, get
    their statistics from a broadcast table.  Their rows then join the other groups' statistics under
    a random second key, which matches none, so no task reads a large group as a whole."""
    by, spark = list(by), df.sparkSession
    path = work_path(spark, "group_stats")
    (source if source is not None else df).groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *[e.alias(n) for n, e in stats.items()]).write.parquet(path)
    agg = spark.read.parquet(path)
    hot = F.col("_rows") > F.lit((agg.agg(F.sum("_rows")).first()[0] or 0) * HOT_SHARE)
    large = agg.where(hot).select(*[F.col(b).alias(f"_h_{b}") for b in by], F.struct(*stats).alias("_large"))
    # The slot is always 0, but a constant would not count as a join key.
    small = agg.where(~hot).select(*[F.col(b).alias(f"_g_{b}") for b in by], F.least("_rows", F.lit(0)).alias("_slot"), F.struct(*stats).alias("_small"))
    base = df.drop(*[n for n in stats if n in df.columns])
    out = base.join(F.broadcast(large), [base[b].eqNullSafe(F.col(f"_h_{b}")) for b in by], "left")
    out = out.withColumn("_spread", F.when(F.col("_large").isNotNull(), 1 + F.pmod(F.xxhash64(*base.columns), F.lit(1 << 20))).otherwise(0).cast("int"))
    out = out.join(small, [*(F.col(b).eqNullSafe(F.col(f"_g_{b}")) for b in by), F.col("_spread") == F.col("_slot")], "left")
    return out.select(*base.columns, *[F.coalesce(F.col("_large")[n], F.col("_small")[n]).alias(n) for n in stats])


#: Parts into which a group with more than ``HOT_SHARE`` of all rows is cut.
HOT_PARTS = 1 << 10


def join_by_row(df: DataFrame, *others: DataFrame, near: str) -> DataFrame:
    """``df`` with the columns that ``others(row_id, near, ...)`` have for its unique ``row_id``, or null.

    Rows are dealt to tasks and sorted by ``near``, not by their ids alone: rows of a firm share much of
    their contents, and take about half the space if they are shuffled and written side by side.  Groups
    with very many rows are cut into parts."""
    least = df.count() * HOT_SHARE
    hot = [r[0] for r in df.where(F.col(near).isNotNull()).groupBy(near).count().where(F.col("count") > least).select(near).collect()]
    part = F.when(F.col(near).isNull() | F.col(near).isin(hot), F.pmod("row_id", F.lit(HOT_PARTS))).otherwise(0)

    def dealt(table: DataFrame) -> DataFrame:
        return table.withColumn("_near", F.xxhash64(near, part)).repartition("_near")

    out = dealt(df)
    for other in others:
        out = out.join(dealt(other).drop(near), ["_near", "row_id"], "left")
    return out.drop("_near")
