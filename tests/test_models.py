import math

import numpy as np
import pytest

from firmscope.operators import regression as R
from firmscope.plans import models as M
from firmscope.plans.pipelines import clean_panel


@pytest.fixture(scope="module")
def frame(spark, medium):
    df, terms = M.model_frame(spark, medium)
    pdf = df.select(M.Y, *terms).toPandas()
    return pdf, terms


def _lstsq(pdf, y, xs):
    X = np.column_stack([np.ones(len(pdf))] + [pdf[x].to_numpy(float) for x in xs])
    beta, *_ = np.linalg.lstsq(X, pdf[y].to_numpy(float), rcond=None)
    resid = pdf[y].to_numpy(float) - X @ beta
    return beta, X, resid


def test_ols_matches_numpy(spark, medium, frame):
    pdf, terms = frame
    fit = {r.term: r for r in M.ols_fit(spark, medium).collect()}
    kept = [t for t in terms if not fit[t].aliased]
    beta, X, resid = _lstsq(pdf, M.Y, kept)
    dfr = len(pdf) - X.shape[1]
    cov = (resid @ resid / dfr) * np.linalg.inv(X.T @ X)
    for i, t in enumerate([R.INTERCEPT, *kept]):
        assert math.isclose(fit[t].estimate, beta[i], rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(fit[t].std_error, math.sqrt(cov[i, i]), rel_tol=1e-5)
    assert fit["FFI12_descUtils"].aliased and fit["FFI12_descUtils"].estimate is None


def test_summary_and_accuracy(spark, medium, frame):
    pdf, terms = frame
    s = M.ols_summary(spark, medium).first()
    fit = {r.term: r for r in M.ols_fit(spark, medium).collect()}
    kept = [t for t in terms if not fit[t].aliased]
    beta, X, resid = _lstsq(pdf, M.Y, kept)
    y = pdf[M.Y].to_numpy(float)
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert s.n == len(pdf) and s.k == len(kept) + 1
    assert math.isclose(s.r2, r2, rel_tol=1e-9)
    assert math.isclose(s.resid_median, float(np.quantile(resid, 0.5)), abs_tol=1e-9)
    a = M.regression_accuracy(spark, medium).first()
    assert abs(a.me) < 1e-9 and math.isclose(a.rmse, math.sqrt(np.mean(resid ** 2)), rel_tol=1e-9)
    assert math.isclose(a.mape, float(np.mean(np.abs(100 * resid / y))), rel_tol=1e-6)


def test_vif_matches_numpy(spark, medium, frame):
    pdf, _ = frame
    v = {r.predictor: r.vif for r in M.fee_vif(spark, medium).collect()}
    preds = list(v)
    for j in preds[:5]:
        others = [p for p in preds if p != j]
        _, _, resid = _lstsq(pdf, j, others)
        x = pdf[j].to_numpy(float)
        r2 = 1 - resid @ resid / ((x - x.mean()) @ (x - x.mean()))
        assert math.isclose(v[j], 1 / (1 - r2), rel_tol=1e-6)


def test_forward_first_step_is_best_single_term(spark, medium, frame):
    pdf, _ = frame
    steps = M.forward_selection(spark, medium).collect()
    kept = [r.term for r in M.ols_fit(spark, medium).collect()
            if r.term != R.INTERCEPT and not r.aliased]
    n = len(pdf)

    def aic(xs):
        _, X, resid = _lstsq(pdf, M.Y, xs)
        return n * math.log(resid @ resid / n) + 2 * X.shape[1]

    assert math.isclose(steps[0].aic, aic([]), rel_tol=1e-9)
    best = min(kept, key=lambda t: aic([t]))
    assert steps[1].term == best and math.isclose(steps[1].aic, aic([best]), rel_tol=1e-9)
    assert all(b.aic < a.aic for a, b in zip(steps, steps[1:]))
    back = M.backward_selection(spark, medium).collect()
    assert back[0].n_terms == len(kept) and all(b.aic < a.aic for a, b in zip(back, back[1:]))


def test_stepwise_search_matches_numpy(spark, medium, frame):
    pdf, _ = frame
    scope = [r.term for r in M.ols_fit(spark, medium).collect() if r.term != R.INTERCEPT and not r.aliased]

    def aic(xs):
        _, X, resid = _lstsq(pdf, M.Y, xs)
        return len(pdf) * math.log(resid @ resid / len(pdf)) + 2 * X.shape[1]

    model, want = [], [("start", None, aic([]), 0)]
    while True:
        moves = [(aic([x for x in scope if (x in model) != (x == t)]), t) for t in scope]
        least, term = min(moves)
        if least >= want[-1][2]:
            break
        action = "drop" if term in model else "add"
        model = [x for x in scope if (x in model) != (x == term)]
        want.append((action, term, least, len(model)))
    got = [(r.action, r.term, r.aic, r.n_terms) for r in M.stepwise_selection(spark, medium).orderBy("step").collect()]
    assert [g[:2] + g[3:] for g in got] == [w[:2] + w[3:] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-9)


def test_stepwise_search_drops_a_term_that_others_replace(spark):
    # Made-up columns: c is the noisy sum of a and b, so it is added first and dropped in the end.
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, 500))
    c, y = a + b + 0.3 * rng.normal(size=500), a + b + 0.05 * rng.normal(size=500)
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(y, a, b, c)], "y double, a double, b double, c double")
    steps = R.select_stepwise(R.moments(df, ["y", "a", "b", "c"]), "y", [], ["a", "b", "c"])
    assert [s["action"] for s in steps] == ["start", "add", "add", "add", "drop"] and steps[1]["term"] == steps[4]["term"] == "c"


def test_aliasing_of_complementary_dummy(spark):
    rows = [(float(i), float(i % 3 == 0), float(i % 3 != 0), 2.0 * i + (i % 3 == 0)) for i in range(30)]
    df = spark.createDataFrame(rows, "x double, d0 double, d1 double, y double")
    m = R.moments(df, ["y", "x", "d0", "d1"])
    assert R.aliased_terms(m, ["x", "d0", "d1"]) == {"x": False, "d0": False, "d1": True}
    zero = spark.createDataFrame([(float(i), 0.0, float(i)) for i in range(10)], "x double, z double, y double")
    assert R.aliased_terms(R.moments(zero, ["y", "x", "z"]), ["x", "z"])["z"]


def test_screen_matches_numpy(spark, medium):
    from firmscope.plans.common import panel
    from firmscope.plans.features import add_features
    from pyspark.sql import functions as F

    rows = add_features(panel(spark, medium)).filter(F.col("AUDIT_FEES").isNotNull())
    pdf = rows.select("AUDIT_FEES", "at").toPandas().dropna()
    slope, intercept = np.polyfit(pdf["at"], pdf["AUDIT_FEES"], 1)
    got = {r.predictor: r for r in M.screen_predictors(spark, medium).collect()}
    assert got["at"].n == len(pdf)
    assert math.isclose(got["at"].slope, slope, rel_tol=1e-6)
    assert got["industry"].slope is None and 0 <= got["industry"].r2 <= 1


def test_holdout_counts(spark, medium, frame):
    pdf, _ = frame
    rows = M.fee_regression_holdout(spark, medium).collect()
    assert rows[0].n_train == math.floor(0.7 * len(pdf) + 0.5)
    assert rows[0].n_train + rows[0].n_test <= len(pdf)
    final = {r.term for r in M.final_fee_model(spark, medium).collect()}
    assert "mv_crsp_log" in final and "FFI12_descUtils" not in final


def test_moments_stay_accurate_far_from_zero(spark):
    # Made-up columns with a large offset and an outlying first row, where
    # uncentred sums of squares would lose every significant digit.
    rng = np.random.default_rng(5)
    a = 1e9 + rng.normal(size=2000)
    b = -3e8 + 0.5 * (a - 1e9) + rng.normal(size=2000)
    a[0] += 40.0
    pdf = np.column_stack([a, b])
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pdf], "a double, b double")
    m = R.moments(df.coalesce(1), ["a", "b"])
    assert m.n == 2000
    assert m.mean == pytest.approx(pdf.mean(axis=0), rel=1e-15)
    expected = (pdf - pdf.mean(axis=0)).T @ (pdf - pdf.mean(axis=0))
    assert m.cross == pytest.approx(expected, rel=1e-9)


def test_backtest_matches_numpy(spark, medium):
    df, terms = M.model_frame(spark, medium, with_market_value=True, drop_levels=("Utils",))
    pdf = df.select("fyear", M.Y, *terms).toPandas()
    got = {r.fyear: r for r in M.fee_backtest(spark, medium).collect()}
    assert sorted(got) == sorted(pdf.fyear.unique())[1:]
    for year, r in got.items():
        old, new = pdf[pdf.fyear < year], pdf[pdf.fyear == year]
        X, Z = (np.column_stack([np.ones(len(part)), part[terms].to_numpy(float)]) for part in (old, new))
        beta = np.linalg.pinv(X) @ old[M.Y].to_numpy()
        known = np.linalg.norm(Z - Z @ np.linalg.pinv(X) @ X, axis=1) < 1e-6
        e = (new[M.Y].to_numpy() - Z @ beta)[known]
        assert (r.n_train, r.n_test) == (len(old), known.sum())
        assert r.me == pytest.approx(e.mean(), abs=1e-7) and r.rmse == pytest.approx(np.sqrt((e ** 2).mean()), rel=1e-6)


def test_expected_fees_match_numpy(spark, medium):
    cleaned = clean_panel(spark, medium).toPandas()
    sizes = ["emp", "at", "mv_crsp", "intan"]
    dummies = [c for c in cleaned if c.startswith("FFI12_desc") and c != "FFI12_desc"]
    with np.errstate(all="ignore"):
        X = np.column_stack([np.ones(len(cleaned)), np.log1p(cleaned[sizes].to_numpy(float)), cleaned[["d_fortune", "BIG4", *dummies]].to_numpy(float)])
    complete = np.isfinite(X).all(axis=1)
    ratios = np.isfinite(cleaned[["profit_margin", "der", "cr", "pctg_invt_at"]].to_numpy(float)).all(axis=1)
    fitted = complete & ratios & cleaned.AUDIT_FEES.notna().to_numpy()
    beta = np.linalg.pinv(X[fitted]) @ np.log1p(cleaned.AUDIT_FEES.to_numpy(float)[fitted])
    known = complete & cleaned.FFI12_desc.isin(cleaned.FFI12_desc[fitted]).to_numpy()
    open_ = cleaned.AUDIT_FEES.isna().to_numpy()
    got = [r.expected_fee for r in M.expected_fees(spark, medium).collect()]
    want = np.sort(np.expm1(X[open_ & known] @ beta))
    assert len(got) == open_.sum() and sum(x is None for x in got) == (open_ & ~known).sum() > 0
    assert np.allclose(np.sort([x for x in got if x is not None]), want, rtol=1e-3)


def test_residuals_match_numpy(spark, medium, frame):
    pdf, terms = frame
    _, _, resid = _lstsq(pdf, M.Y, terms)
    got = M.fee_residuals(spark, medium).toPandas()
    assert np.allclose(np.sort(got.residual), np.sort(resid), atol=1e-6) and np.allclose(got.actual - got.predicted, got.residual)
