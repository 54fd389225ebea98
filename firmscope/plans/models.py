"""Audit-fee regression plans: screening, full-data fit, diagnostics,
AIC searches and the seeded hold-out models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmscope.functions.columns import is_finite, is_present, log1p_or_neg_inf
from firmscope.operators import regression as R
from firmscope.operators import sampling
from firmscope.operators.features import log_transform, one_hot
from firmscope.operators.ranking import ntile_by_rank
from firmscope.plans.common import ROW_KEY, n, panel, panel_with_row_id, value_digest
from firmscope.plans.features import FINITE_REQUIRED, add_features, industry_levels
from firmscope.plans.pipelines import clean_panel
from firmscope.session import work_path
from firmscope.sources.panel import write_table

Y = "audit_fees_log"
SEED = 1
TRAIN_FRACTION = 0.7

COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("aliased", T.BooleanType()),
])
STEP_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("action", T.StringType()),
    T.StructField("term", T.StringType()), T.StructField("aic", T.DoubleType()),
    T.StructField("n_terms", T.IntegerType()),
])


def model_frame(spark: SparkSession, folder: str, with_market_value: bool = False,
                drop_levels: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Rows with a fee; y = ln(1 + fee); terms ln(1+x) of size measures,
    Fortune and big-four flags (missing as 0) and one dummy per industry
    level of the panel, ascending.  Rows with a missing or infinite term
    are left out.  Returns the frame and its term order."""
    raw = panel_with_row_id(spark, folder)
    levels = [lv for lv in industry_levels(raw) if lv not in drop_levels]
    sizes = ["emp_log", "at_log", *(["mv_crsp_log"] if with_market_value else []), "intan_log"]
    src = {"emp_log": "emp", "at_log": "at", "mv_crsp_log": "mv_crsp", "intan_log": "intan"}
    df = raw.withColumn("row_values", value_digest(raw.drop("row_id"))).filter(is_present("AUDIT_FEES")).select(
        *ROW_KEY, "row_id", "row_values", "FFI12_desc", log1p_or_neg_inf("AUDIT_FEES").alias(Y),
        *[log1p_or_neg_inf(src[s]).alias(s) for s in sizes],
        F.coalesce(F.col("d_fortune"), F.lit(0)).cast("double").alias("d_fortune"),
        F.coalesce(F.col("BIG4"), F.lit(0)).cast("double").alias("BIG4"))
    df = one_hot(df, "FFI12_desc", levels)
    dummies = [f"FFI12_desc{lv}" for lv in levels]
    df = df.withColumns({d: F.col(d).cast("double") for d in dummies})
    terms = [*sizes, "d_fortune", "BIG4", *dummies]
    return R.complete_rows(df, [Y, *terms]), terms


def _full_fit(spark: SparkSession, folder: str):
    frame, terms = model_frame(spark, folder)
    m = R.moments(frame, [Y, *terms])
    return frame, terms, m, R.fit_ols(m, Y, terms)


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Full-data fit of log fee with standard errors and p-values."""
    _, _, _, fit = _full_fit(spark, folder)
    rows = R.coefficient_rows(fit)
    return spark.createDataFrame([tuple(r[f.name] for f in COEF_SCHEMA) for r in rows], COEF_SCHEMA)


def aliased_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that are exact linear combinations of earlier kept terms."""
    _, terms, m, _ = _full_fit(spark, folder)
    al = R.aliased_terms(m, terms)
    rows = [(1, R.INTERCEPT, False)] + [(i + 2, t, al[t]) for i, t in enumerate(terms)]
    return spark.createDataFrame(rows, "position int, term string, aliased boolean")


SUMMARY_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("df_resid", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in (
        "r2", "adj_r2", "sigma", "f_stat", "f_p_value", "resid_min", "resid_q1", "resid_median",
        "resid_q3", "resid_max")],
])


def ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    """R squared, adjusted R squared, residual error, F and residual quartiles."""
    frame, _, _, fit = _full_fit(spark, folder)
    s = {**R.fit_summary(fit), **R.residual_quantiles(frame, fit)}
    return spark.createDataFrame([tuple(s[f.name] for f in SUMMARY_SCHEMA.fields)], SUMMARY_SCHEMA)


def fee_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted log fee and residual for every frame row."""
    frame, _, _, fit = _full_fit(spark, folder)
    pred = R.prediction(fit)
    return frame.select(*ROW_KEY, F.col(Y).alias("actual"), pred.alias("predicted"),
                        (F.col(Y) - pred).alias("residual"))


def regression_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """ME, RMSE, MAE, MPE and MAPE of the full-data fit on the log scale."""
    frame, _, _, fit = _full_fit(spark, folder)
    acc = R.accuracy(frame, Y, R.prediction(fit))
    return acc.select(F.col("n").cast("bigint"), "me", "rmse", "mae", "mpe", "mape")


def _vif_frame(spark: SparkSession, m: R.Moments, predictors: list[str]) -> DataFrame:
    v = R.vif(m, predictors)
    return spark.createDataFrame([(p, float(v[p]), bool(v[p] > 10)) for p in predictors],
                                 "predictor string, vif double, over_10 boolean")


def fee_vif(spark: SparkSession, folder: str) -> DataFrame:
    """Variance inflation factor of each non-aliased predictor."""
    _, _, m, fit = _full_fit(spark, folder)
    return _vif_frame(spark, m, fit.kept)


def _steps(spark: SparkSession, trace: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in STEP_SCHEMA) for r in trace], STEP_SCHEMA)


def forward_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Forward AIC search from the intercept over the non-aliased terms."""
    _, _, m, fit = _full_fit(spark, folder)
    return _steps(spark, R.select_forward(m, Y, [], fit.kept))


def backward_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Backward AIC elimination from the full non-aliased model."""
    _, _, m, fit = _full_fit(spark, folder)
    return _steps(spark, R.select_backward(m, Y, fit.kept))


def stepwise_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way AIC search from the intercept."""
    _, _, m, fit = _full_fit(spark, folder)
    return _steps(spark, R.select_stepwise(m, Y, [], fit.kept))


SCREEN_NUMERIC = ["emp", "at", "profit_margin", "der", "cr", "pctg_invt_at", "pctg_ppe_at",
                  "d_fortune", "BIG4", "auop", "intan"]


def screen_predictors(spark: SparkSession, folder: str, min_r2: float = 0.01,
                      alpha: float = 0.05) -> DataFrame:
    """One-variable screens of the raw fee; keep significant ones with R2 >= 1%."""
    rows = add_features(panel(spark, folder)).filter(is_present("AUDIT_FEES"))
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("double")
                             for c in ("d_fortune", "BIG4", "auop")})
    out = R.screen_numeric(rows, "AUDIT_FEES", SCREEN_NUMERIC)
    out.append({"predictor": "industry", **R.screen_categorical(rows, "AUDIT_FEES", "FFI12_desc")})
    recs = [(r["predictor"], int(r["n"]), r["slope"], r["r2"], r["p_value"],
             bool(r["p_value"] is not None and r["r2"] is not None
                  and r["p_value"] < alpha and r["r2"] >= min_r2)) for r in out]
    return spark.createDataFrame(
        recs, "predictor string, n bigint, slope double, r2 double, p_value double, keep boolean")


HOLDOUT_SCHEMA = T.StructType([
    *[f for f in COEF_SCHEMA.fields if f.name != "aliased"],
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
])


def _holdout(spark: SparkSession, folder: str, with_market_value: bool,
             drop_levels: tuple[str, ...], out_dir: str | None) -> DataFrame:
    frame, terms = model_frame(spark, folder, with_market_value, drop_levels)
    split = sampling.train_test_split(frame, TRAIN_FRACTION, SEED, ["row_values"])
    out_dir = out_dir or work_path(spark, "holdout_model")
    write_table(split, f"{out_dir}/split.parquet")
    split = spark.read.parquet(f"{out_dir}/split.parquet")
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    m = R.moments(train, [Y, *terms])
    fit = R.fit_ols(m, Y, terms)
    pred = R.prediction(fit)
    n_test = test.count()
    write_table(R.accuracy(test, Y, pred), f"{out_dir}/test_accuracy.parquet")
    write_table(_vif_frame(spark, m, fit.kept), f"{out_dir}/vif.parquet")
    write_table(test.select(*ROW_KEY, F.col(Y).alias("actual"), pred.alias("predicted"),
                            (F.col(Y) - pred).alias("residual")),
                f"{out_dir}/test_residuals.parquet")
    rows = [(r["term"], r["estimate"], r["std_error"], r["t_value"], r["p_value"], m.n, n_test)
            for r in R.coefficient_rows(fit)]
    return spark.createDataFrame(rows, HOLDOUT_SCHEMA)


def fee_regression_holdout(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Log fee on log size, Fortune, big-four and industry dummies, fitted on
    a seeded 70% sample and scored on rows equal to no training row.  Writes
    the held-out accuracy, the variance inflation factors and the test
    residuals beside the split."""
    return _holdout(spark, folder, False, (), out_dir)


def final_fee_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The hold-out model with log market value added and the Utils dummy
    left out."""
    return _holdout(spark, folder, True, ("Utils",), out_dir)


def fee_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the final fee model, fitted to all earlier fiscal years, predicts each year's log fees.

    One scan gives the moments of every year, which add up to those of the years before.  A row on
    which equally good fits disagree, as when its industry is new, is not scored."""
    frame, terms = model_frame(spark, folder, with_market_value=True, drop_levels=("Utils",))
    before = R.moments_before(frame, [Y, *terms], "fyear")
    columns = [R.INTERCEPT, *terms]
    fits = []
    for year, m in before.items():
        fit = R.fit_ols(m, Y, terms)
        relations = [[r.get(c, 0.0) for c in columns] for r in R.aliased_relations(m, fit)]
        fits.append((year, m.n, [fit.coef.get(c, 0.0) for c in columns], relations))
    fits = F.broadcast(spark.createDataFrame(fits, "fyear int, n_train long, coef array<double>, relations array<array<double>>"))

    def value(weights: Column) -> Column:
        return sum((F.get(weights, F.lit(i + 1)) * F.col(t) for i, t in enumerate(terms)), F.get(weights, F.lit(0)))

    scored = frame.join(fits, "fyear")
    known = F.forall("relations", lambda r: F.abs(value(r)) < 1e-6)
    errors = R.accuracy(scored.where(known), Y, value(F.col("coef")), ["fyear"])
    out = fits.select("fyear", "n_train").join(errors, "fyear", "left")
    return out.select("fyear", "n_train", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_test"), "me", "rmse", "mae", "mpe", "mape")


def expected_fees(spark: SparkSession, folder: str) -> DataFrame:
    """The audit fee in dollars that each filing without one should expect.

    The final fee model is fitted to the cleaned filings that have a fee and finite ratios.  A filing
    with a missing or infinite term gets no estimate, nor does one of an industry without fees."""
    sizes = {"emp_log": "emp", "at_log": "at", "mv_crsp_log": "mv_crsp", "intan_log": "intan"}
    cleaned = clean_panel(spark, folder, carried=False)
    fittable = F.col("AUDIT_FEES").isNotNull()
    for c in FINITE_REQUIRED:
        fittable = fittable & is_finite(c)
    rows = cleaned.select(*ROW_KEY, "FFI12_desc", "AUDIT_FEES", fittable.alias("fittable"), log1p_or_neg_inf("AUDIT_FEES").alias(Y),
                          *[log1p_or_neg_inf(c).alias(t) for t, c in sizes.items()],
                          F.col("d_fortune").cast("double").alias("d_fortune"), F.col("BIG4").cast("double").alias("BIG4"))
    path = work_path(spark, "expected_fees")
    write_table(rows, path)
    rows = spark.read.parquet(path)

    fitted = R.complete_rows(rows.where("fittable"), [Y, *sizes])
    levels = sorted(r[0] for r in fitted.select("FFI12_desc").distinct().collect())
    terms = [*sizes, "d_fortune", "BIG4", *(f"FFI12_desc{level}" for level in levels)]
    missing = rows.where(F.col("AUDIT_FEES").isNull())
    if not levels:
        return missing.select("cid", "fyear", "datadate", "FFI12_desc", F.lit(None).cast("double").alias("expected_fee"))
    frame = one_hot(fitted, "FFI12_desc", levels)
    fit = R.fit_ols(R.moments(frame, [Y, *terms]), Y, terms)
    complete = F.col("FFI12_desc").isin(levels)
    for t in [*sizes, "d_fortune", "BIG4"]:
        complete = complete & is_finite(t)
    fee = F.when(complete, F.expm1(R.prediction(fit)))
    return one_hot(missing, "FFI12_desc", levels).select("cid", "fyear", "datadate", "FFI12_desc", fee.alias("expected_fee"))


def big4_fee_premium(spark: SparkSession, folder: str) -> DataFrame:
    """How much more big-four auditors charge per industry than others charge firms of similar size.

    Mean log fees are compared within ten size classes of the whole panel; a class counts as much as it
    has big-four filings, and only if it has others too.  A premium of 0.2 means 20% more."""
    rows = log_transform(panel_with_row_id(spark, folder), {"log_at": "at"})
    rows = rows.select(*ROW_KEY, "row_id", "log_at", "FFI12_desc", F.coalesce("BIG4", F.lit(0)).alias("big4"), log1p_or_neg_inf("AUDIT_FEES").alias(Y))
    sized = ntile_by_rank(rows, "log_at", 10, by=[], order_after=["cid", "fyear", "datadate"], out_col="size_class", tiebreak="row_id")
    big4, other = F.when(F.col("big4") == 1, F.col(Y)), F.when(F.col("big4") == 0, F.col(Y))
    cells = sized.where(F.col("size_class").isNotNull()).groupBy("FFI12_desc", "size_class").agg(
        F.count(big4).alias("n_big4"), F.count(other).alias("n_other"), (F.avg(big4) - F.avg(other)).alias("gap"))
    gap = F.sum(F.col("gap") * F.col("n_big4")) / F.sum("n_big4")
    return cells.where("n_big4 > 0 and n_other > 0").groupBy("FFI12_desc").agg(
        F.sum("n_big4").alias("n_big4"), F.sum("n_other").alias("n_other"), F.expm1(gap).alias("premium"))


BIG4_FEE_PREMIUM_SQL = f"""
WITH s AS (SELECT FFI12_desc, coalesce("BIG4", 0) AS big4, ln(1 + {n('AUDIT_FEES')}) AS fee,
                  ntile(10) OVER (ORDER BY {n('at')}, cid, fyear, datadate) AS size_class
           FROM firm_years WHERE {n('at')} >= 0),
c AS (SELECT FFI12_desc, count(*) FILTER (WHERE big4 = 1) AS n_big4, count(*) FILTER (WHERE big4 = 0) AS n_other,
             avg(fee) FILTER (WHERE big4 = 1) - avg(fee) FILTER (WHERE big4 = 0) AS gap
      FROM s WHERE fee IS NOT NULL GROUP BY FFI12_desc, size_class)
SELECT FFI12_desc, sum(n_big4)::BIGINT AS n_big4, sum(n_other)::BIGINT AS n_other,
       exp(sum(gap * n_big4) / sum(n_big4)) - 1 AS premium
FROM c WHERE n_big4 > 0 AND n_other > 0 GROUP BY FFI12_desc
"""
