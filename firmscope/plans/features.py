"""Feature plans: logs, dummies, labels, ratio features and size tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmscope.functions.columns import is_finite, is_present
from firmscope.operators import features as feat
from firmscope.operators.ranking import exact_quantiles, ntile_by_rank
from firmscope.plans.common import ROW_KEY, n, panel, panel_with_row_id
from firmscope.session import work_path
from firmscope.sources.panel import write_table

KEY_SQL = "cid, fyear, datadate"

LOG_SIZE = {"log_at": "at", "log_sale": "sale", "log_emp": "emp", "log_intan": "intan"}


def log_size_features(spark: SparkSession, folder: str) -> DataFrame:
    """ln of assets, sales, employees and intangibles; zero as -Infinity."""
    df = feat.log_transform(panel(spark, folder), LOG_SIZE)
    return df.select(*ROW_KEY, *LOG_SIZE)


def _log_sql(c: str) -> str:
    v = n(c)
    return (f"CASE WHEN {v} > 0 THEN ln({v}) WHEN {v} = 0 THEN '-inf'::DOUBLE END")


def _log1p_sql(c: str) -> str:
    v = n(c)
    return (f"CASE WHEN {v} > -1 THEN ln(1 + {v}) WHEN {v} = -1 THEN '-inf'::DOUBLE END")


LOG_SIZE_FEATURES_SQL = f"""
SELECT {KEY_SQL}, {", ".join(f"{_log_sql(s)} AS {o}" for o, s in LOG_SIZE.items())}
FROM firm_years
"""

LOG1P = {"emp_log": "emp", "at_log": "at", "intan_log": "intan", "mv_crsp_log": "mv_crsp",
         "audit_fees_log": "AUDIT_FEES"}


def log1p_features(spark: SparkSession, folder: str) -> DataFrame:
    """The fee model's ln(1 + x) transforms."""
    df = feat.log1p_transform(panel(spark, folder), LOG1P)
    return df.select(*ROW_KEY, *LOG1P)


LOG1P_FEATURES_SQL = f"""
SELECT {KEY_SQL}, {", ".join(f"{_log1p_sql(s)} AS {o}" for o, s in LOG1P.items())}
FROM firm_years
"""


# The twelve industry codes of the panel's classification, in ascending order.
INDUSTRY_LEVELS = ["BusEq", "Chems", "Durbl", "Enrgy", "Hlth", "Manuf", "Money", "NoDur",
                   "Other", "Shops", "Telcm", "Utils"]


def industry_levels(df: DataFrame) -> list[str]:
    """The twelve codes plus any other level found, sorted; a code with no
    row still gets its (all-zero) column, so the schema does not depend on
    which industries a sample happens to hold."""
    return sorted(set(INDUSTRY_LEVELS) | set(feat.levels_of(df, "FFI12_desc")))


def industry_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """One 0/1 column per industry level, named column + level."""
    df = panel(spark, folder).select(*ROW_KEY, "FFI12_desc")
    return feat.one_hot(df, "FFI12_desc", industry_levels(df))


INDUSTRY_DUMMIES_SQL = f"""
SELECT {KEY_SQL}, FFI12_desc,
       {", ".join(f"(FFI12_desc = '{lv}')::INT AS FFI12_desc{lv}" for lv in INDUSTRY_LEVELS)}
FROM firm_years
"""


def fee_presence_label(spark: SparkSession, folder: str) -> DataFrame:
    df = panel(spark, folder)
    return df.select(*ROW_KEY, "FFI12_desc", feat.presence_label("AUDIT_FEES").alias("present"))


FEE_PRESENCE_LABEL_SQL = f"""
SELECT {KEY_SQL}, FFI12_desc, ({n('AUDIT_FEES')} IS NOT NULL)::INT AS present FROM firm_years
"""

CUTS = [("mean", None), ("q1", 0.25), ("median", 0.5), ("q3", 0.75)]


def fee_cutoffs(fees: DataFrame, value: str = "AUDIT_FEES") -> dict[str, float]:
    """Mean and interpolated quartiles of the fees, as four scalars."""
    qs = exact_quantiles(fees, value, [p for _, p in CUTS if p is not None]).collect()
    by_p = {r["p"]: r[value] for r in qs}
    mean = fees.agg(F.avg(value)).first()[0]
    return {name: (mean if p is None else by_p.get(p)) for name, p in CUTS}


def high_fee_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each filing with a fee, labelled against the mean and the quartiles."""
    fees = panel(spark, folder).filter(is_present("AUDIT_FEES")).select(
        *ROW_KEY, "AUDIT_FEES")
    cut = fee_cutoffs(fees)
    cuts = F.array(*[F.struct(F.lit(k).alias("cut"), F.lit(v).cast("double").alias("cutoff"))
                     for k, v in cut.items()])
    out = fees.select(*ROW_KEY, "AUDIT_FEES", F.inline(cuts))
    return out.select("cut", *ROW_KEY, "AUDIT_FEES", "cutoff",
                      feat.threshold_label("AUDIT_FEES", F.col("cutoff")).cast("int").alias("high"))


HIGH_FEE_LABEL_SQL = f"""
WITH f AS (SELECT {KEY_SQL}, "AUDIT_FEES" FROM firm_years WHERE {n('AUDIT_FEES')} IS NOT NULL),
c AS (SELECT * FROM (VALUES ('mean'), ('q1'), ('median'), ('q3')) t(cut)),
s AS (SELECT avg("AUDIT_FEES") AS mean, quantile_cont("AUDIT_FEES", 0.25) AS q1,
             quantile_cont("AUDIT_FEES", 0.5) AS median, quantile_cont("AUDIT_FEES", 0.75) AS q3
      FROM f),
k AS (SELECT cut, CASE cut WHEN 'mean' THEN mean WHEN 'q1' THEN q1 WHEN 'median' THEN median
                  ELSE q3 END AS cutoff FROM c, s)
SELECT cut, {KEY_SQL}, "AUDIT_FEES", cutoff, ("AUDIT_FEES" > cutoff)::INT AS high FROM f, k
"""

RATIOS = {
    "profit_margin": ("ni", "sale"),
    "der": ("td", "te"),
    "cr": ("act", "lct"),
    "pctg_invt_at": ("invt", "at"),
    "pctg_ppe_at": ("ppegt", "at"),
}
FINITE_REQUIRED = ["profit_margin", "der", "cr", "pctg_invt_at"]
FEATURE_COLUMNS = ["td", "te", *RATIOS]


def add_features(df: DataFrame) -> DataFrame:
    """Debt and equity totals, five ratios, and the finite filter on the
    first four ratios; no shuffle."""
    df = df.withColumns({"td": F.col("dltt") + F.col("dlc"), "te": F.col("ceq") + F.col("re")})
    df = feat.ratio_features(df, RATIOS)
    cond = F.lit(True)
    for c in FINITE_REQUIRED:
        cond = cond & is_finite(c)
    return df.filter(cond)


def build_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Feature table of every kept row, and the fee table of kept rows with
    a fee, both written; returns the written feature table."""
    kept = add_features(panel(spark, folder)).select(
        *ROW_KEY, "AUDIT_FEES", *FEATURE_COLUMNS)
    out_dir = out_dir or work_path(spark, "features")
    write_table(kept, f"{out_dir}/features.parquet")
    written = spark.read.parquet(f"{out_dir}/features.parquet")
    write_table(written.filter(is_present("AUDIT_FEES")), f"{out_dir}/with_fee.parquet")
    return written


def _div_sql(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
            f"WHEN {b} = 0 AND {a} > 0 THEN 'inf'::DOUBLE WHEN {b} = 0 AND {a} < 0 THEN '-inf'::DOUBLE "
            f"WHEN {b} = 0 THEN NULL ELSE {a} / {b} END")


BUILD_FEATURES_SQL = f"""
WITH b AS (SELECT {KEY_SQL}, {n('AUDIT_FEES')} AS "AUDIT_FEES",
                  {n('dltt')} + {n('dlc')} AS td, {n('ceq')} + {n('re')} AS te,
                  {n('ni')} AS ni, {n('sale')} AS sale, {n('act')} AS act, {n('lct')} AS lct,
                  {n('invt')} AS invt, {n('at')} AS "at", {n('ppegt')} AS ppegt FROM firm_years),
r AS (SELECT {KEY_SQL}, "AUDIT_FEES", td, te,
             {_div_sql('ni', 'sale')} AS profit_margin, {_div_sql('td', 'te')} AS der,
             {_div_sql('act', 'lct')} AS cr, {_div_sql('invt', '"at"')} AS pctg_invt_at,
             {_div_sql('ppegt', '"at"')} AS pctg_ppe_at FROM b)
SELECT * FROM r WHERE {" AND ".join(f"isfinite({c})" for c in FINITE_REQUIRED)}
"""


def size_decile_within_firm(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-count tiles of ln(at) within each firm (rank within firm)."""
    df = feat.log_transform(panel_with_row_id(spark, folder), {"log_at": "at"})
    df = df.select(*ROW_KEY, "log_at", "row_id")
    tiled = ntile_by_rank(df, "log_at", 10, by=["cid"], order_after=["fyear", "datadate"],
                          out_col="at_bins", tiebreak="row_id")
    return tiled.select(*ROW_KEY, "log_at", "at_bins")


SIZE_DECILE_WITHIN_FIRM_SQL = f"""
WITH l AS (SELECT {KEY_SQL}, {_log_sql('at')} AS log_at FROM firm_years)
SELECT {KEY_SQL}, log_at, NULL::INT AS at_bins FROM l WHERE log_at IS NULL
UNION ALL
SELECT {KEY_SQL}, log_at,
       (ntile(10) OVER (PARTITION BY cid ORDER BY log_at, fyear, datadate))::INT AS at_bins
FROM l WHERE log_at IS NOT NULL
"""


def size_decile_global(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-count deciles of ln(at) over the whole panel."""
    df = feat.log_transform(panel_with_row_id(spark, folder), {"log_at": "at"})
    df = df.select(*ROW_KEY, "log_at", "row_id")
    tiled = ntile_by_rank(df, "log_at", 10, by=[], order_after=["cid", "fyear", "datadate"],
                          out_col="at_decile", tiebreak="row_id")
    return tiled.filter(F.col("log_at").isNotNull()).select(*ROW_KEY, "log_at", "at_decile")


SIZE_DECILE_GLOBAL_SQL = f"""
WITH l AS (SELECT {KEY_SQL}, {_log_sql('at')} AS log_at FROM firm_years)
SELECT {KEY_SQL}, log_at,
       (ntile(10) OVER (ORDER BY log_at, cid, fyear, datadate))::INT AS at_decile
FROM l WHERE log_at IS NOT NULL
"""
