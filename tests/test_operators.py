"""Small hand-worked cases for single operators (inputs made up for the tests)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmscope.functions.columns import divide, log_or_neg_inf
from firmscope.functions.distributions import binom_upper_p
from firmscope.operators import impute, profile, ranking, relational


def test_entity_mean_fill(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", None), ("A", 30.0), ("B", None)], "g string, x double")
    out = sorted(impute.impute_entity_mean(df, ["x"], "g").collect(), key=lambda r: (r.g, r.x or 0))
    assert [(r.g, r.x) for r in out] == [("A", 10.0), ("A", 20.0), ("A", 30.0), ("B", None)]


def test_cascade_counts_earlier_fills(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", None), ("B", 40.0), ("C", None)], "f string, x double")
    step1 = impute.impute_entity_mean(df, ["x"], "f")
    step2 = impute.impute_peer_mean(step1.withColumn("peer", F.lit(1)), ["x"], ["peer"])
    assert {r.f: r.x for r in step2.filter(F.col("f") == "C").collect()} == {"C": 20.0}


def test_ratio_fill_is_mean_of_ratios(spark):
    df = spark.createDataFrame([(1.0, 2.0), (30.0, 100.0), (5.0, 0.0), (None, 10.0)], "c double, b double")
    out = impute.impute_by_ratio(df.withColumn("g", F.lit(1)), "c", "b", ["g"], "_r", "m")
    assert out.filter(F.col("b") == 10.0).first().c == pytest.approx(4.0)


def test_invalid_mean_includes_invalid(spark):
    df = spark.createDataFrame([(-2.0,), (8.0,), (None,)], "x double").withColumn("g", F.lit(1))
    out = impute.impute_invalid_mean(df, "x", F.col("x") < 0, ["g"], "m")
    assert sorted(r.x for r in out.collect()) == [3.0, 3.0, 8.0]


def test_cap_keeps_missing(spark):
    df = spark.createDataFrame([(5.0, 3.0), (2.0, 3.0), (5.0, None)], "v double, b double")
    out = impute.cap_at_column(df, "v", F.col("b")).collect()
    assert [r.v for r in out] == [3.0, 2.0, None]


def test_ratio_and_log_edges(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0)], "a double, b double")
    assert [r[0] for r in df.select(divide("a", "b")).collect()] == [math.inf, -math.inf, None]
    logs = spark.createDataFrame([(1.0,), (0.0,), (-1.0,)], "x double").select(log_or_neg_inf("x"))
    assert [r[0] for r in logs.collect()] == [0.0, -math.inf, None]


def test_tiles_within_group(spark):
    df = spark.createDataFrame([(1, 3.0, 0), (1, 1.0, 1), (1, None, 2), (1, 2.0, 3)],
                               "g int, v double, row_id long")
    out = ranking.ntile_by_rank(df, "v", 10, ["g"], [], "t", tiebreak="row_id")
    assert {r.row_id: r.t for r in out.collect()} == {0: 3, 1: 1, 2: None, 3: 2}


def test_global_tiles_of_23(spark):
    df = spark.range(23).select(F.col("id").cast("double").alias("v"), F.col("id").alias("row_id"))
    out = ranking.ntile_by_rank(df, "v", 10, [], [], "t", tiebreak="row_id", num_partitions=4)
    sizes = sorted(out.groupBy("t").count().collect())
    assert [r["count"] for r in sizes] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_ranks_survive_a_hot_group(spark):
    # One group holds most rows; ranks must still be 0..m-1 without gaps.
    rows = [(0 if i % 10 else i, float(i % 7), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, v double, row_id long").repartition(7)
    out = ranking.rank_within(df, ["g"], [F.col("v"), F.col("row_id")], num_partitions=6)
    hot = sorted(r._rank for r in out.filter("g = 0").collect())
    assert hot == list(range(len(hot)))


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    q = {r.p: r.v for r in ranking.exact_quantiles(df, "v", [0.25, 0.5, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5}


def test_selected_quantiles_match_numpy(spark, tmp_path):
    # Made-up values: a third of one group is a repeated zero, a group of
    # one, a tiny group and a group with no present value.
    rng = np.random.default_rng(3)
    rows = [("a", 0.0 if rng.random() < 0.33 else round(float(x), 2))
            for x in rng.normal(size=20000)]
    rows += [("b", 5.0), ("c", 1.0), ("c", -2.0), ("c", 1.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    df.write.parquet(str(tmp_path / "values"))
    df = spark.read.parquet(str(tmp_path / "values"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    for by in ([], ["g"]):
        got = {(tuple(r[b] for b in by), r.p): r.v for r in ranking.exact_quantiles(
            df, "v", probs, by=by, accuracy=1000).collect()}
        groups: dict[tuple, list[float]] = {}
        for g, v in rows:
            if v is not None:
                groups.setdefault((g,) if by else (), []).append(v)
        assert len(got) == len(groups) * len(probs)
        for key, vals in groups.items():
            for p in probs:
                assert got[(key, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_ranked_quantiles_with_half_of_all_values_equal(spark):
    # The way taken when a sketch bracket misses; a repeated value is one row of its ranking.
    values = [7.0] * 500 + [float(i % 90) for i in range(500)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(5)
    probs = [0.0, 0.05, 0.25, 0.5, 0.77, 1.0]
    got = {r.p: (r.v, r.n) for r in ranking.exact_quantiles_by_rank(df, "v", probs, num_partitions=4).collect()}
    assert got == {p: (pytest.approx(float(np.quantile(values, p))), 1000) for p in probs}


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert ranking.exact_quantiles(df, "v", [0.5]).collect() == []
    assert ranking.exact_quantiles(df, "v", [0.5], by=["g"]).collect() == []


def test_binomial_tails_match_their_sums():
    for n, p in [(1, 0.5), (7, 0.1), (40, 0.63), (300, 0.02)]:
        for k in range(1, n + 1, max(1, n // 9)):
            tail = math.fsum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k, n + 1))
            assert binom_upper_p(k, n, p) == pytest.approx(tail, rel=1e-9, abs=1e-13)


def test_anti_join_null_safe(spark):
    left = spark.createDataFrame([(1, None), (2, 2), (2, 2), (3, 3), (3, 3)], "a int, b int")
    right = spark.createDataFrame([(1, None), (2, 2)], "a int, b int")
    assert sorted(map(tuple, relational.anti_join(left, right).collect())) == [(3, 3), (3, 3)]


def test_summary_counts_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (4.0,)], "x double")
    r = profile.summarize_numeric(df, ["x"]).first()
    assert (r.n_present, r.n_missing, r.median) == (2, 2, 2.5)


def test_many_tiles_equal_single_tiles(spark):
    rows = [(i % 4, float((i * 7) % 13) if i % 5 else None, float(i % 3), i) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, a double, b double, row_id long")
    many = ranking.ntiles_by_rank(df, {"ta": "a", "tb": "b"}, 10, ["g"], "row_id")
    one_a = ranking.ntile_by_rank(df, "a", 10, ["g"], [], "ta", tiebreak="row_id")
    one_b = ranking.ntile_by_rank(df, "b", 10, ["g"], [], "tb", tiebreak="row_id")
    got = {r.row_id: (r.ta, r.tb) for r in many.collect()}
    a = {r.row_id: r.ta for r in one_a.collect()}
    b = {r.row_id: r.tb for r in one_b.collect()}
    assert got == {k: (a[k], b[k]) for k in a}


def test_broadcasts_go_by_bytes_not_rows(spark):
    few_wide, many_narrow = spark.range(10).selectExpr("repeat('x', 1000) AS word"), spark.range(100).selectExpr("'x' AS word")
    hinted = [relational.broadcast_if_small(df, 8000)._jdf.queryExecution().logical().toString() for df in (few_wide, many_narrow)]
    assert ["broadcast" in plan for plan in hinted] == [False, True]
    assert relational.broadcast_if_small(few_wide.where("false"), 0).count() == 0


def test_group_mean_on_every_row(spark):
    from firmscope.operators.groups import attach_group_mean

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), (None, 5.0)], "g string, x double")
    out = {(r.g, r.x): r.m for r in attach_group_mean(df, {"m": "x"}, ["g"]).collect()}
    assert out == {("a", 1.0): 2.0, ("a", 3.0): 2.0, ("b", None): None, (None, 5.0): 5.0}


def test_confusion_table(spark):
    from firmscope.operators import metrics

    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "p int, a int")
    cells = {(r.predicted, r.actual): r.n for r in metrics.confusion_matrix(df, "p", "a").collect()}
    assert cells == {(1, 1): 1, (1, 0): 1, (0, 0): 2}


def test_large_groups_are_spread_over_tasks(spark):
    from firmscope.operators.groups import attach_group_stats, attach_skewed_group_stats

    df = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 300 != 1, F.col("id") % 4001).alias("g"),
                                    F.col("id").alias("x"), F.lit("old").alias("m"))
    stats = {"m": F.avg("x"), "n": F.count("x")}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = attach_skewed_group_stats(df, ["g"], stats)
        rows = sorted(r["count"] for r in got.groupBy(F.spark_partition_id().alias("p")).count().collect())
        want = attach_group_stats(df, ["g"], stats)
        assert sorted(map(tuple, got.select("x", "m", "n").collect())) == sorted(map(tuple, want.select("x", "m", "n").collect()))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert rows[-1] < 2 * rows[len(rows) // 2]


def test_kth_smallest_counts_ties(spark):
    from firmscope.operators.sampling import kth_smallest

    values = [-(1 << 63), -5, -5, -1, 0, 0, 0, 3, 1 << 40, (1 << 63) - 1]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for k in (1, 3, 5, 7, 10):
        v = sorted(values)[k - 1]
        assert kth_smallest(df, "v", k) == (v, sum(x < v for x in values), values.count(v))


def test_density_is_the_full_sum(spark):
    import numpy as np

    from firmscope.operators.density import bandwidth, kernel_density

    v = np.concatenate([np.random.default_rng(3).normal(size=700), [40.0, -25.0, -25.0]])
    got = kernel_density(spark.createDataFrame([(float(x),) for x in v], "v double"), "v").orderBy("point").toPandas()
    h = bandwidth(v.std(ddof=1), np.quantile(v, 0.75) - np.quantile(v, 0.25), len(v))
    x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 512)
    full = np.exp(-((x[:, None] - v) / h) ** 2 / 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
    assert np.allclose(got.x, x) and np.abs(got.density - full).max() < 1e-9 * full.max()
    assert kernel_density(spark.createDataFrame([(1.0,), (1.0,)], "v double"), "v").count() == 0
