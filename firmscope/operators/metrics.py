"""Classification metrics: confusion tables and their statistics, ROC, AUC.

Counts come from one Spark aggregate; the statistics are arithmetic on four
numbers.  The ROC curve needs running sums over the distinct scores, which
use the distributed ranking helper instead of a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmscope.functions.distributions import binom_upper_p, chi2_1_upper_p, clopper_pearson
from firmscope.operators.ranking import running_sums


def confusion_matrix(df: DataFrame, predicted: str | Column, actual: str | Column) -> DataFrame:
    """``table(pred, actual)``: one row per (predicted, actual) with its count."""
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    a = F.col(actual) if isinstance(actual, str) else actual
    return df.groupBy(p.alias("predicted"), a.alias("actual")).agg(F.count(F.lit(1)).alias("n"))


def confusion_counts(df: DataFrame, predicted: Column, actual: Column, positive=1) -> dict:
    row = df.agg(
        F.count_if((predicted == positive) & (actual == positive)).alias("tp"),
        F.count_if((predicted == positive) & (actual != positive)).alias("fp"),
        F.count_if((predicted != positive) & (actual != positive)).alias("tn"),
        F.count_if((predicted != positive) & (actual == positive)).alias("fn"),
    ).first()
    return {k: int(row[k]) for k in ("tp", "fp", "tn", "fn")}


STATS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("tp", "fp", "tn", "fn", "n")]
    + [T.StructField(c, T.DoubleType()) for c in (
        "accuracy", "acc_low", "acc_high", "nir", "acc_p", "kappa", "mcnemar_p", "sensitivity",
        "specificity", "ppv", "npv", "prevalence", "detection_rate", "detection_prevalence",
        "balanced_accuracy")]
)


def _ratio(a: float, b: float) -> float | None:
    return a / b if b else None


def confusion_statistics(tp: int, fp: int, tn: int, fn: int) -> dict:
    """Accuracy with its exact interval and no-information test, kappa,
    McNemar's test and the per-class rates."""
    n = tp + fp + tn + fn
    acc = _ratio(tp + tn, n)
    low, high = clopper_pearson(tp + tn, n) if n else (None, None)
    nir = max(tp + fn, tn + fp) / n if n else None
    acc_p = binom_upper_p(tp + tn, n, nir) if n else None
    pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) if n else None
    kappa = _ratio(acc - pe, 1 - pe) if n and pe != 1 else None
    disc = fp + fn
    mcn = chi2_1_upper_p((abs(fp - fn) - 1) ** 2 / disc) if disc else None
    sens, spec = _ratio(tp, tp + fn), _ratio(tn, tn + fp)
    return {
        "tp": tp, "fp": fp, "tn": tn, "fn": fn, "n": n, "accuracy": acc,
        "acc_low": low, "acc_high": high, "nir": nir, "acc_p": acc_p, "kappa": kappa,
        "mcnemar_p": mcn, "sensitivity": sens, "specificity": spec,
        "ppv": _ratio(tp, tp + fp), "npv": _ratio(tn, tn + fn),
        "prevalence": _ratio(tp + fn, n), "detection_rate": _ratio(tp, n),
        "detection_prevalence": _ratio(tp + fp, n),
        "balanced_accuracy": (sens + spec) / 2 if sens is not None and spec is not None else None,
    }


def confusion_stats(df: DataFrame, predicted: Column, actual: Column, positive=1) -> DataFrame:
    c = confusion_counts(df, predicted, actual, positive)
    stats = confusion_statistics(c["tp"], c["fp"], c["tn"], c["fn"])
    spark: SparkSession = df.sparkSession
    return spark.createDataFrame([tuple(stats[f.name] for f in STATS_SCHEMA.fields)], STATS_SCHEMA)


def _score_table(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Distinct scores with positive and negative counts, with running sums
    from the highest score down (rows at or above each score)."""
    g = df.select(score.cast("double").alias("score"), label.cast("int").alias("label")).filter(
        F.col("score").isNotNull()).groupBy("score").agg(
        F.sum("label").cast("bigint").alias("pos"),
        F.sum(1 - F.col("label")).cast("bigint").alias("neg"))
    return running_sums(g, [], [F.col("score").desc()], {"pos": F.col("pos"), "neg": F.col("neg")})


def roc_curve(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Sensitivity and specificity when rows scoring at least each distinct
    score are called positive."""
    t = _score_table(df, label, score)
    p, nn = F.col("tot_pos"), F.col("tot_neg")
    return t.select(
        F.col("score").alias("threshold"),
        F.when((p > 0) & (nn > 0), F.col("cum_pos") / p).alias("sensitivity"),
        F.when((p > 0) & (nn > 0), (nn - F.col("cum_neg")) / nn).alias("specificity"),
    )


def roc_auc(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting
    half; higher score is positive.  NULL when a class is absent."""
    t = _score_table(df, label, score)
    below = F.col("tot_neg") - F.col("cum_neg")
    agg = t.agg(
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("_s"),
        F.max("tot_pos").alias("n_pos"), F.max("tot_neg").alias("n_neg"))
    return agg.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("_s") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))

