"""Repair plans: group means on every row, gap fills, caps and derivations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.operators import impute
from firmscope.operators.groups import attach_group_stats
from firmscope.operators.relational import constraint_violations as violations
from firmscope.plans.common import ROW_KEY, n, panel

KEY_SQL = "cid, fyear, datadate"


def firm_group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each filing with its firm's mean price and sales and its industry's
    mean total assets (all years, copies counted)."""
    df = panel(spark, folder).select(*ROW_KEY, "FFI12_desc", "prcc_f", "sale", "at")
    df = attach_group_stats(df, ["cid"], {"prcc_f_avg": F.avg("prcc_f"),
                                          "avg_sale_per_company": F.avg("sale")})
    df = attach_group_stats(df, ["FFI12_desc"], {"avg_at_by_industry": F.avg("at")})
    return df.select(*ROW_KEY, "FFI12_desc", "prcc_f_avg", "avg_sale_per_company",
                     "avg_at_by_industry")


FIRM_GROUP_MEANS_SQL = f"""
SELECT {KEY_SQL}, FFI12_desc,
       avg({n('prcc_f')}) OVER (PARTITION BY cid) AS prcc_f_avg,
       avg({n('sale')}) OVER (PARTITION BY cid) AS avg_sale_per_company,
       avg({n('at')}) OVER (PARTITION BY FFI12_desc) AS avg_at_by_industry
FROM firm_years
"""

FIRM_FILL_COLUMNS = ["prcc_f", "lt", "dltt", "sale", "ni", "oiadp"]


def firm_mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of six amounts become the firm's own mean over all years."""
    df = panel(spark, folder).select(*ROW_KEY, *FIRM_FILL_COLUMNS)
    return impute.impute_entity_mean(df, FIRM_FILL_COLUMNS, "cid").select(
        *ROW_KEY, *FIRM_FILL_COLUMNS)


FIRM_MEAN_FILL_SQL = f"""
SELECT {KEY_SQL}, {", ".join(
    f'coalesce({n(c)}, avg({n(c)}) OVER (PARTITION BY cid)) AS "{c}"' for c in FIRM_FILL_COLUMNS)}
FROM firm_years
"""


def peer_mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing selling-and-admin expense becomes the industry mean."""
    df = panel(spark, folder).select(*ROW_KEY, "FFI12_desc", "xsga")
    out = impute.impute_peer_mean(df, ["xsga"], ["FFI12_desc"],
                                  out_names={"xsga": "xsga_filled"})
    return out.select(*ROW_KEY, "FFI12_desc", "xsga", "xsga_filled")


PEER_MEAN_FILL_SQL = f"""
SELECT {KEY_SQL}, FFI12_desc, {n('xsga')} AS xsga,
       coalesce({n('xsga')}, avg({n('xsga')}) OVER (PARTITION BY FFI12_desc)) AS xsga_filled
FROM firm_years
"""


def industry_ratio_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing current assets become total assets times the industry's mean
    of finite act/at row ratios."""
    df = panel(spark, folder).select(*ROW_KEY, "FFI12_desc", "at", "act")
    out = impute.impute_by_ratio(df, "act", "at", ["FFI12_desc"], ratio_name="_act_at_row",
                                 mean_name="act_at", out="act_filled")
    return out.select(*ROW_KEY, "FFI12_desc", "at", "act", "act_at", "act_filled")


def _finite_ratio_sql(num: str, den: str) -> str:
    return (f"CASE WHEN {num} IS NOT NULL AND {den} IS NOT NULL AND {den} <> 0 "
            f"THEN {num} / {den} END")


INDUSTRY_RATIO_FILL_SQL = f"""
SELECT {KEY_SQL}, FFI12_desc, "at", act, act_at,
       coalesce(act, "at" * act_at) AS act_filled
FROM (SELECT *, avg({_finite_ratio_sql('act', '"at"')}) OVER (PARTITION BY FFI12_desc) AS act_at
      FROM (SELECT {KEY_SQL}, FFI12_desc, {n('at')} AS "at", {n('act')} AS act FROM firm_years))
"""


def capx_invalid_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing or negative capital expenditure becomes the firm mean, which
    includes the negative values."""
    df = panel(spark, folder).select(*ROW_KEY, "capx")
    out = impute.impute_invalid_mean(df, "capx", F.col("capx") < 0, ["cid"],
                                     mean_name="firm_mean", out="capx_filled")
    return out.select(*ROW_KEY, "capx", "firm_mean", "capx_filled")


CAPX_INVALID_FILL_SQL = f"""
SELECT {KEY_SQL}, capx, firm_mean,
       CASE WHEN capx IS NULL OR capx < 0 THEN firm_mean ELSE capx END AS capx_filled
FROM (SELECT {KEY_SQL}, {n('capx')} AS capx,
             avg({n('capx')}) OVER (PARTITION BY cid) AS firm_mean FROM firm_years)
"""


def cascade_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Short-term debt: the firm mean first, then liabilities times the
    industry's mean debt-to-liabilities ratio, which counts step-one fills."""
    df = panel(spark, folder).select(*ROW_KEY, "FFI12_desc", "dlc", "lt")
    step1 = impute.impute_entity_mean(df, ["dlc"], "cid", out_names={"dlc": "dlc1"})
    step2 = impute.impute_by_ratio(step1, "dlc1", "lt", ["FFI12_desc"], ratio_name="_dlc_lt_row",
                                   mean_name="dlc_lt", out="dlc_filled")
    return step2.select(*ROW_KEY, "FFI12_desc", "dlc", "dlc1", "dlc_lt", "dlc_filled")


CASCADE_FILL_SQL = f"""
WITH s1 AS (
  SELECT {KEY_SQL}, FFI12_desc, {n('dlc')} AS dlc, {n('lt')} AS lt,
         coalesce({n('dlc')}, avg({n('dlc')}) OVER (PARTITION BY cid)) AS dlc1
  FROM firm_years),
s2 AS (SELECT *, avg({_finite_ratio_sql('dlc1', 'lt')}) OVER (PARTITION BY FFI12_desc) AS dlc_lt
       FROM s1)
SELECT {KEY_SQL}, FFI12_desc, dlc, dlc1, dlc_lt, coalesce(dlc1, lt * dlc_lt) AS dlc_filled FROM s2
"""

ZERO_FILLED = ["d_fortune", "gdwl", "intan", "sstk", "txdb", "txp", "BIG4", "auop"]


def zero_fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Missing flags and sparse amounts become 0; a missing description ''."""
    df = panel(spark, folder).select(*ROW_KEY, *ZERO_FILLED, "busdesc")
    out = impute.fill_constant(df, {c: 0 for c in ZERO_FILLED})
    return out.withColumn("busdesc", F.coalesce(F.col("busdesc"), F.lit("")))


_INT_FLAGS = {"d_fortune", "BIG4", "auop"}


def _zero_sql(c: str) -> str:
    if c in _INT_FLAGS:
        return f'coalesce("{c}", 0)::INT AS "{c}"'
    return f'coalesce({n(c)}, 0)::DOUBLE AS "{c}"'


ZERO_FILL_DEFAULTS_SQL = f"""
SELECT {KEY_SQL}, {", ".join(_zero_sql(c) for c in ZERO_FILLED)}, coalesce(busdesc, '') AS busdesc
FROM firm_years
"""


def dividend_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Dividends become 0 where missing or negative."""
    df = panel(spark, folder).select(*ROW_KEY, "dvc")
    return impute.fill_invalid(df, "dvc", F.col("dvc") < 0, 0.0, out="dvc_filled").select(
        *ROW_KEY, "dvc", F.col("dvc_filled").cast("double"))


DIVIDEND_FILL_SQL = f"""
SELECT {KEY_SQL}, {n('dvc')} AS dvc,
       CASE WHEN {n('dvc')} IS NULL OR {n('dvc')} < 0 THEN 0.0 ELSE dvc END AS dvc_filled
FROM firm_years
"""


def asset_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory capped at current assets, gross plant at non-current assets."""
    df = panel(spark, folder).select(*ROW_KEY, "at", "act", "invt", "ppegt")
    df = df.withColumn("nca", F.col("at") - F.col("act"))
    df = impute.cap_at_column(df, "invt", F.col("act"), out="invt_capped")
    df = impute.cap_at_column(df, "ppegt", F.col("nca"), out="ppegt_capped")
    return df.select(*ROW_KEY, "nca", "invt_capped", "ppegt_capped")


ASSET_CAPS_SQL = f"""
SELECT {KEY_SQL}, nca,
       CASE WHEN invt > act THEN act WHEN invt <= act THEN invt END AS invt_capped,
       CASE WHEN ppegt > nca THEN nca WHEN ppegt <= nca THEN ppegt END AS ppegt_capped
FROM (SELECT {KEY_SQL}, {n('act')} AS act, {n('invt')} AS invt, {n('ppegt')} AS ppegt,
             {n('at')} - {n('act')} AS nca FROM firm_years)
"""


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Filings whose inventory exceeds current assets or whose gross plant
    exceeds non-current assets, one row per broken rule."""
    df = panel(spark, folder)
    rules = {
        "invt_gt_act": (F.col("invt"), F.col("act")),
        "ppegt_gt_nca": (F.col("ppegt"), F.col("at") - F.col("act")),
    }
    return violations(df, rules, ROW_KEY)


CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT 'invt_gt_act' AS rule, {KEY_SQL}, {n('invt')} AS value, {n('act')} AS bound
FROM firm_years WHERE {n('invt')} > {n('act')}
UNION ALL
SELECT 'ppegt_gt_nca' AS rule, {KEY_SQL}, {n('ppegt')} AS value, {n('at')} - {n('act')} AS bound
FROM firm_years WHERE {n('ppegt')} > {n('at')} - {n('act')}
"""


def balance_derivations(spark: SparkSession, folder: str) -> DataFrame:
    """Common equity recomputed as assets minus liabilities on every row,
    and non-current assets."""
    df = panel(spark, folder)
    return df.select(*ROW_KEY, "ceq", (F.col("at") - F.col("lt")).alias("ceq_derived"),
                     (F.col("at") - F.col("act")).alias("nca"))


BALANCE_DERIVATIONS_SQL = f"""
SELECT {KEY_SQL}, {n('ceq')} AS ceq, {n('at')} - {n('lt')} AS ceq_derived,
       {n('at')} - {n('act')} AS nca
FROM firm_years
"""

