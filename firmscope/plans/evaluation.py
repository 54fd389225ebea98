"""Sampling, classification-metric and chart-data plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.columns import is_finite, is_present, log1p_or_neg_inf
from firmscope.operators import density, metrics, sampling
from firmscope.plans.common import ROW_KEY, n, panel, panel_with_row_id, value_digest

SEED = 1
TRAIN_FRACTION = 0.7


# Rows are compared on all their columns through one digest, so that sampling carries no others.
SPLIT_VALUES = ["row_values"]


def _fee_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = panel_with_row_id(spark, folder)
    rows = rows.withColumn("row_values", value_digest(rows.drop("row_id"))).filter(is_present("AUDIT_FEES"))
    return rows.select("row_id", "row_values", *ROW_KEY, "AUDIT_FEES")


def sample_rows(spark: SparkSession, folder: str, fraction: float = TRAIN_FRACTION,
                seed: int = SEED) -> DataFrame:
    """A seeded 70% sample of the filings with a fee, exactly round(0.7 n) rows."""
    s = sampling.sample_fraction(_fee_rows(spark, folder), fraction, seed, SPLIT_VALUES)
    return s.select(*ROW_KEY, "AUDIT_FEES")


def train_test_split(spark: SparkSession, folder: str, fraction: float = TRAIN_FRACTION,
                     seed: int = SEED) -> DataFrame:
    """Training sample and a test set of rows equal to no training row."""
    s = sampling.train_test_split(_fee_rows(spark, folder), fraction, seed, SPLIT_VALUES)
    return s.select("split", *ROW_KEY, "AUDIT_FEES")


def big4_presence_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion statistics of 'a big-four audit predicts a reported fee'."""
    df = panel(spark, folder)
    predicted = F.coalesce(F.col("BIG4"), F.lit(0))
    actual = is_present("AUDIT_FEES").cast("int")
    return metrics.confusion_stats(df, predicted, actual, 1)


def size_presence_roc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC curve of total assets as a score for reporting a fee."""
    df = panel(spark, folder)
    return metrics.roc_curve(df, is_present("AUDIT_FEES").cast("int"), F.col("at"))


SIZE_PRESENCE_ROC_SQL = f"""
WITH s AS (SELECT {n('at')} AS score, ({n('AUDIT_FEES')} IS NOT NULL)::INT AS label FROM firm_years
           WHERE {n('at')} IS NOT NULL),
g AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn,
             sum(pos) OVER () AS p, sum(neg) OVER () AS nn FROM g)
SELECT score AS threshold,
       CASE WHEN p > 0 AND nn > 0 THEN cp / p END::DOUBLE AS sensitivity,
       CASE WHEN p > 0 AND nn > 0 THEN (nn - cn) / nn END::DOUBLE AS specificity FROM c
"""


def size_presence_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of total assets for reporting a fee."""
    df = panel(spark, folder)
    return metrics.roc_auc(df, is_present("AUDIT_FEES").cast("int"), F.col("at"))


SIZE_PRESENCE_AUC_SQL = f"""
WITH s AS (SELECT {n('at')} AS score, ({n('AUDIT_FEES')} IS NOT NULL)::INT AS label FROM firm_years
           WHERE {n('at')} IS NOT NULL),
p AS (SELECT score FROM s WHERE label = 1), q AS (SELECT score FROM s WHERE label = 0),
c AS (SELECT (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM q) AS n_neg)
SELECT n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN
         (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END)
          FROM p, q) / (n_pos * n_neg) END::DOUBLE AS auc
FROM c
"""


def assets_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of ln(at) over rows with at > 0, 512 points."""
    df = panel(spark, folder).filter(F.col("at") > 0).select(F.ln("at").alias("log_at"))
    return density.kernel_density(df, "log_at", 512)


ASSETS_DENSITY_SQL = f"""
WITH v AS (SELECT ln({n('at')}) AS v FROM firm_years WHERE {n('at')} > 0),
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v),
b AS (SELECT *, 0.9 * (CASE WHEN iqr = 0 THEN sd ELSE least(sd, iqr / 1.34) END) * pow(n, -0.2) AS h
      FROM s),
g AS (SELECT (i + 1)::INT AS point, lo - 3 * h + i * ((hi + 3 * h) - (lo - 3 * h)) / 511 AS x, n, h
      FROM b, range(512) t(i))
SELECT point, x, sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY point, x, n, h
"""


def fee_scatter_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of ln(1+fee) against ln(1+at) on a 20 x 20 grid per industry."""
    df = panel(spark, folder).filter(is_present("AUDIT_FEES")).select(
        "FFI12_desc", log1p_or_neg_inf("at").alias("x"), log1p_or_neg_inf("AUDIT_FEES").alias("y"))
    return density.scatter_bins(df, "x", "y", 20, hue="FFI12_desc")


def _bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 ELSE "
            f"least(floor(({v} - {lo}) / (({hi} - {lo}) / {bins})) + 1, {bins}) END::INT")


FEE_SCATTER_BINS_SQL = f"""
WITH r AS (SELECT FFI12_desc, ln(1 + {n('at')}) AS x, ln(1 + {n('AUDIT_FEES')}) AS y FROM firm_years
           WHERE {n('AUDIT_FEES')} IS NOT NULL AND {n('at')} IS NOT NULL),
m AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM r)
SELECT FFI12_desc, {_bin_sql('x', 'xl', 'xh', 20)} AS x_bin, {_bin_sql('y', 'yl', 'yh', 20)} AS y_bin,
       count(*)::BIGINT AS n
FROM r, m GROUP BY 1, 2, 3
"""

PAIR_VARIABLES = {"at_log": "at", "emp_log": "emp", "intan_log": "intan",
                  "audit_fees_log": "AUDIT_FEES"}


def pair_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise 10 x 10 and diagonal histograms of the log size and fee variables."""
    df = panel(spark, folder).select(
        *[log1p_or_neg_inf(s).alias(o) for o, s in PAIR_VARIABLES.items()])
    return density.pair_histograms(df, list(PAIR_VARIABLES), 10)


PAIR_HISTOGRAMS_SQL = f"""
WITH r AS (SELECT {", ".join(f"ln(1 + {n(s)}) AS {o}" for o, s in PAIR_VARIABLES.items())}
           FROM firm_years),
m AS (SELECT {", ".join(f"min({o}) AS {o}_lo, max({o}) AS {o}_hi" for o in PAIR_VARIABLES)} FROM r),
b AS (SELECT {", ".join(f"{_bin_sql(o, o + '_lo', o + '_hi', 10)} AS {o}" for o in PAIR_VARIABLES)}
      FROM r, m)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_x, '{c}' AS col_y, {a} AS x_bin, {c} AS y_bin, count(*)::BIGINT AS n "
    f"FROM b WHERE {a} IS NOT NULL AND {c} IS NOT NULL GROUP BY 3, 4"
    for a in PAIR_VARIABLES for c in PAIR_VARIABLES)

CORRELATION_VARIABLES = ["audit_fees_log", "at_log", "emp_log", "intan_log", "mv_crsp_log",
                         "BIG4", "d_fortune"]


def fee_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations among the fee model's variables on the log scale."""
    df = panel(spark, folder).select(
        log1p_or_neg_inf("AUDIT_FEES").alias("audit_fees_log"), log1p_or_neg_inf("at").alias("at_log"),
        log1p_or_neg_inf("emp").alias("emp_log"), log1p_or_neg_inf("intan").alias("intan_log"),
        log1p_or_neg_inf("mv_crsp").alias("mv_crsp_log"),
        F.coalesce(F.col("BIG4"), F.lit(0)).cast("double").alias("BIG4"),
        F.coalesce(F.col("d_fortune"), F.lit(0)).cast("double").alias("d_fortune"))
    cond = F.lit(True)
    for c in CORRELATION_VARIABLES:
        cond = cond & is_finite(c)
    return density.correlation_matrix(df.filter(cond), CORRELATION_VARIABLES)


_CORR_SRC = {"audit_fees_log": "AUDIT_FEES", "at_log": "at", "emp_log": "emp",
             "intan_log": "intan", "mv_crsp_log": "mv_crsp"}

FEE_CORRELATION_MATRIX_SQL = f"""
WITH r AS (SELECT {", ".join(f"ln(1 + {n(s)}) AS {o}" for o, s in _CORR_SRC.items())},
                  coalesce("BIG4", 0)::DOUBLE AS "BIG4", coalesce(d_fortune, 0)::DOUBLE AS d_fortune
           FROM firm_years),
f AS (SELECT * FROM r WHERE {" AND ".join(f'isfinite("{c}")' for c in CORRELATION_VARIABLES)})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS x, '{b}' AS y, CASE WHEN var_samp(\"{a}\") > 0 AND var_samp(\"{b}\") > 0 THEN "
    f"{'1.0' if a == b else f'corr(\"{a}\", \"{b}\")'} END::DOUBLE AS r, count(*)::BIGINT AS n FROM f"
    for a in CORRELATION_VARIABLES for b in CORRELATION_VARIABLES)

