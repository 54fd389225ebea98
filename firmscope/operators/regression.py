"""Least squares from one distributed pass of centred moments.

Spark reduces the rows of a model frame to the count, the means and the
centred cross-product matrix of the response and every term.  Only that small matrix
reaches the Spark driver; fitting, aliasing, variance inflation and every
candidate model of an AIC search are solved from it without touching the
rows again.  Scoring a fit is a linear column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmscope.functions.columns import is_finite
from firmscope.functions.distributions import f_upper_p, t_two_sided_p
from firmscope.operators.ranking import exact_quantiles

INTERCEPT = "(Intercept)"
ALIAS_TOL = 1e-7


@dataclass
class Moments:
    names: list[str]
    n: int
    mean: np.ndarray
    cross: np.ndarray  # centred sums of products, n * covariance

    def idx(self, names: Sequence[str]) -> list[int]:
        pos = {c: i for i, c in enumerate(self.names)}
        return [pos[c] for c in names]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return df.filter(cond)


def moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Count, means and centred cross products of ``cols`` over ``df``
    (which should hold complete rows only), from one scan.

    The values are shifted by one observed row (read from a single
    partition) before summing, and the sums are centred afterwards:
    ``sum((x-c)(y-c')) - n * (mean_x-c)(mean_y-c')``.  A shift inside the
    data keeps the sums as accurate as centring on the mean, without the
    extra pass that would find the mean first; plain sums keep the aggregate
    inside whole-stage code generation, which a wide ``covar_pop`` aggregate
    would overflow."""
    cols = list(cols)
    k = len(cols)
    first = df.select(*cols).limit(1).collect()
    if not first:
        return Moments(cols, 0, np.zeros(k), np.zeros((k, k)))
    shift = np.array([float(v) for v in first[0]], dtype=float)
    return _centred(cols, shift, *_shifted_sums(df, cols, shift).popitem()[1])


def _shifted_sums(df: DataFrame, cols: list[str], shift: np.ndarray, by: str | None = None) -> dict:
    """``(count, sums, sums of products)`` of the shifted columns for each value of ``by``."""
    k = len(cols)
    keys = [by] if by else []
    shifted = df.select(*keys, *[(F.col(c) - F.lit(float(shift[i]))).alias(f"z{i}") for i, c in enumerate(cols)])
    rows = shifted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(f"z{i}").alias(f"s{i}") for i in range(k)],
        *[F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"c{i}_{j}")
          for i in range(k) for j in range(i, k)]).collect()
    out = {}
    for row in rows:
        products = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                products[i, j] = products[j, i] = row[f"c{i}_{j}"] or 0.0
        out[row[by] if by else None] = (int(row["n"]), np.array([row[f"s{i}"] or 0.0 for i in range(k)]), products)
    return out


def _centred(cols: list[str], shift: np.ndarray, n: int, sums: np.ndarray, products: np.ndarray) -> Moments:
    d = sums / n
    return Moments(cols, n, shift + d, products - n * np.outer(d, d))


def moments_before(df: DataFrame, cols: Sequence[str], order: str) -> dict:
    """For each value of ``order`` but the first: the moments of all rows with a smaller value.

    One scan sums the rows of each value; as all sums share one shift, earlier ones just add up.  The
    number of values should be small, like that of years."""
    cols = list(cols)
    first = df.select(*cols).limit(1).collect()
    if not first:
        return {}
    shift = np.array([float(v) for v in first[0]], dtype=float)
    parts = _shifted_sums(df, cols, shift, order)
    out, total = {}, None
    for value in sorted(parts):
        if total is not None:
            out[value] = _centred(cols, shift, *total)
        total = parts[value] if total is None else tuple(a + b for a, b in zip(total, parts[value]))
    return out


def aliased_terms(m: Moments, terms: Sequence[str], tol: float = ALIAS_TOL) -> dict[str, bool]:
    """Sweep terms in order; a term is aliased when its centred sum of
    squares left after the earlier kept terms is within ``tol`` of none
    (a constant column, all zeros included, is aliased by the intercept)."""
    kept: list[str] = []
    out: dict[str, bool] = {}
    for t in terms:
        j = m.idx([t])[0]
        sjj = m.cross[j, j]
        if sjj <= 1e-12 * max(m.n, 1):
            out[t] = True
            continue
        if kept:
            K = m.idx(kept)
            a = m.cross[np.ix_(K, K)]
            b = m.cross[K, j]
            resid = sjj - b @ np.linalg.solve(a, b)
        else:
            resid = sjj
        out[t] = bool(resid <= tol * sjj)
        if not out[t]:
            kept.append(t)
    return out


def rss(m: Moments, y: str, xs: Sequence[str]) -> float:
    """Residual sum of squares of y on xs with intercept."""
    yi = m.idx([y])[0]
    syy = m.cross[yi, yi]
    if not xs:
        return float(syy)
    K = m.idx(xs)
    a = m.cross[np.ix_(K, K)]
    b = m.cross[K, yi]
    return float(max(syy - b @ np.linalg.solve(a, b), 0.0))


@dataclass
class OlsFit:
    y: str
    terms: list[str]          # every requested term, in order
    kept: list[str]
    aliased: dict[str, bool]
    coef: dict[str, float]    # kept terms and the intercept
    se: dict[str, float]
    n: int
    rss: float
    tss: float

    @property
    def k(self) -> int:
        return len(self.kept) + 1

    @property
    def df_resid(self) -> int:
        return self.n - self.k


def fit_ols(m: Moments, y: str, terms: Sequence[str]) -> OlsFit:
    """OLS with intercept; aliased terms get no coefficient."""
    terms = list(terms)
    al = aliased_terms(m, terms)
    kept = [t for t in terms if not al[t]]
    yi = m.idx([y])[0]
    tss = float(m.cross[yi, yi])
    coef: dict[str, float] = {}
    se: dict[str, float] = {}
    if kept:
        K = m.idx(kept)
        a = m.cross[np.ix_(K, K)]
        b = m.cross[K, yi]
        inv = np.linalg.inv(a)
        beta = inv @ b
        r = float(max(tss - b @ beta, 0.0))
    else:
        beta, inv, K, r = np.array([]), np.zeros((0, 0)), [], tss
    dfr = m.n - (len(kept) + 1)
    sigma2 = r / dfr if dfr > 0 else float("nan")
    xbar = m.mean[K] if kept else np.array([])
    coef[INTERCEPT] = float(m.mean[yi] - (beta @ xbar if kept else 0.0))
    se[INTERCEPT] = math.sqrt(sigma2 * (1.0 / m.n + (xbar @ inv @ xbar if kept else 0.0)))
    for i, t in enumerate(kept):
        coef[t] = float(beta[i])
        se[t] = math.sqrt(sigma2 * inv[i, i])
    return OlsFit(y, terms, kept, al, coef, se, m.n, r, tss)


def coefficient_rows(fit: OlsFit) -> list[dict]:
    """Estimate, standard error, t and two-sided p per term, intercept first."""
    rows = []
    for t in [INTERCEPT, *fit.terms]:
        if t != INTERCEPT and fit.aliased[t]:
            rows.append({"term": t, "estimate": None, "std_error": None, "t_value": None,
                         "p_value": None, "aliased": True})
            continue
        est, s = fit.coef[t], fit.se[t]
        tv = est / s if s > 0 else (math.copysign(math.inf, est) if est else float("nan"))
        rows.append({"term": t, "estimate": est, "std_error": s, "t_value": tv,
                     "p_value": t_two_sided_p(tv, fit.df_resid), "aliased": False})
    return rows


def aliased_relations(m: Moments, fit: OlsFit) -> list[dict[str, float]]:
    """For each aliased term the combination of intercept and terms that is 0 in all fitted rows.

    Fits that are equally good differ by multiples of these combinations, so they agree on a new row
    only if each combination is 0 there too."""
    K = m.idx(fit.kept)
    out = []
    for t in fit.terms:
        if fit.aliased[t]:
            j = m.idx([t])[0]
            weights = np.linalg.solve(m.cross[np.ix_(K, K)], m.cross[K, j]) if K else np.zeros(0)
            constant = m.mean[j] - weights @ m.mean[K]
            out.append({INTERCEPT: -float(constant), t: 1.0, **{k: -float(w) for k, w in zip(fit.kept, weights)}})
    return out


def prediction(fit: OlsFit) -> Column:
    """The fitted linear value as a column expression."""
    e = F.lit(fit.coef[INTERCEPT])
    for t in fit.kept:
        e = e + F.lit(fit.coef[t]) * F.col(t)
    return e


def fit_summary(fit: OlsFit) -> dict:
    k, n, dfr = fit.k, fit.n, fit.df_resid
    r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / dfr if r2 is not None and dfr > 0 else None
    sigma = math.sqrt(fit.rss / dfr) if dfr > 0 else None
    if k > 1 and dfr > 0 and fit.rss > 0:
        f = ((fit.tss - fit.rss) / (k - 1)) / (fit.rss / dfr)
        fp = f_upper_p(f, k - 1, dfr)
    else:
        f, fp = None, None
    return {"n": n, "k": k, "df_resid": dfr, "r2": r2, "adj_r2": adj, "sigma": sigma,
            "f_stat": f, "f_p_value": fp}


def residual_quantiles(df: DataFrame, fit: OlsFit) -> dict:
    """Minimum, quartiles (interpolated) and maximum of y - fitted."""
    res = df.select((F.col(fit.y) - prediction(fit)).alias("r"))
    q = {r["p"]: r["r"] for r in exact_quantiles(res, "r", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    return {"resid_min": q.get(0.0), "resid_q1": q.get(0.25), "resid_median": q.get(0.5),
            "resid_q3": q.get(0.75), "resid_max": q.get(1.0)}


def vif(m: Moments, predictors: Sequence[str]) -> dict[str, float]:
    """1 / (1 - R2_j) of each predictor on the others with intercept."""
    out = {}
    for j in predictors:
        others = [p for p in predictors if p != j]
        jj = m.idx([j])[0]
        sjj = m.cross[jj, jj]
        r = rss(m, j, others)
        r2 = 1.0 - r / sjj if sjj > 0 else 1.0
        out[j] = math.inf if r2 >= 1.0 else 1.0 / (1.0 - r2)
    return out


def aic(m: Moments, y: str, xs: Sequence[str]) -> float:
    """n ln(RSS/n) + 2k, k the coefficients including the intercept."""
    r = rss(m, y, xs)
    return m.n * math.log(r / m.n) + 2 * (len(xs) + 1) if r > 0 else -math.inf


def _step_row(step: int, action: str, term: str | None, a: float, n_terms: int) -> dict:
    return {"step": step, "action": action, "term": term, "aic": a, "n_terms": n_terms}


def select_forward(m: Moments, y: str, start: Sequence[str], scope: Sequence[str]) -> list[dict]:
    """Add the scope term that lowers AIC most until none does."""
    model = list(start)
    cur = aic(m, y, model)
    trace = [_step_row(0, "start", None, cur, len(model))]
    while True:
        best, best_t = cur, None
        for t in scope:
            if t in model:
                continue
            a = aic(m, y, [*model, t])
            if a < best:
                best, best_t = a, t
        if best_t is None:
            return trace
        model.append(best_t)
        cur = best
        trace.append(_step_row(len(trace), "add", best_t, cur, len(model)))


def select_backward(m: Moments, y: str, start: Sequence[str]) -> list[dict]:
    """Drop the term whose removal lowers AIC most until none does."""
    model = list(start)
    cur = aic(m, y, model)
    trace = [_step_row(0, "start", None, cur, len(model))]
    while model:
        best, best_t = cur, None
        for t in model:
            a = aic(m, y, [x for x in model if x != t])
            if a < best:
                best, best_t = a, t
        if best_t is None:
            break
        model.remove(best_t)
        cur = best
        trace.append(_step_row(len(trace), "drop", best_t, cur, len(model)))
    return trace


def select_stepwise(m: Moments, y: str, start: Sequence[str], scope: Sequence[str]) -> list[dict]:
    """Each round the single addition or removal with the lowest AIC; ties
    prefer the earlier term in ``scope`` order, then a removal."""
    order = {t: i for i, t in enumerate(scope)}
    model = list(start)
    cur = aic(m, y, model)
    trace = [_step_row(0, "start", None, cur, len(model))]
    while True:
        moves = []
        for t in model:
            moves.append((aic(m, y, [x for x in model if x != t]), order.get(t, 1 << 30), 0, "drop", t))
        for t in scope:
            if t not in model:
                moves.append((aic(m, y, [*model, t]), order[t], 1, "add", t))
        if not moves:
            return trace
        best = min(moves, key=lambda x: (x[0], x[1], x[2]))
        if not best[0] < cur:
            return trace
        cur = best[0]
        if best[3] == "drop":
            model.remove(best[4])
        else:
            model.append(best[4])
        trace.append(_step_row(len(trace), best[3], best[4], cur, len(model)))


def accuracy(df: DataFrame, actual: str, predicted: Column, by: Sequence[str] = ()) -> DataFrame:
    """ME, RMSE, MAE, MPE and MAPE of ``actual - predicted``, for each ``by`` group; rows with a
    zero actual are left out of the percentage errors only."""
    e = F.col(actual) - predicted
    pct = F.when(F.col(actual) != 0, 100 * e / F.col(actual))
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("me"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"), F.avg(pct).alias("mpe"), F.avg(F.abs(pct)).alias("mape"))


def screen_numeric(df: DataFrame, y: str, xs: Sequence[str]) -> list[dict]:
    """One-variable least squares of y on each x over rows where both are
    finite: n, slope, r2 and the slope's two-sided t-test p-value, from one
    aggregate of ``regr_*`` statistics."""
    aggs = []
    for i, x in enumerate(xs):
        ok = is_finite(x) & is_finite(y)
        yy, xx = F.when(ok, F.col(y)), F.when(ok, F.col(x))
        aggs += [F.regr_count(yy, xx).alias(f"n{i}"), F.regr_sxx(yy, xx).alias(f"sxx{i}"),
                 F.regr_syy(yy, xx).alias(f"syy{i}"), F.regr_sxy(yy, xx).alias(f"sxy{i}")]
    row = df.agg(*aggs).first()
    out = []
    for i, x in enumerate(xs):
        n = int(row[f"n{i}"] or 0)
        sxx, syy, sxy = (row[f"sxx{i}"] or 0.0), (row[f"syy{i}"] or 0.0), (row[f"sxy{i}"] or 0.0)
        if n < 3 or sxx <= 0:
            out.append({"predictor": x, "n": n, "slope": None, "r2": None, "p_value": None})
            continue
        slope = sxy / sxx
        r2 = sxy * sxy / (sxx * syy) if syy > 0 else None
        resid = max(syy - sxy * sxy / sxx, 0.0)
        se = math.sqrt(resid / (n - 2) / sxx)
        t = slope / se if se > 0 else math.copysign(math.inf, slope) if slope else float("nan")
        out.append({"predictor": x, "n": n, "slope": slope, "r2": r2,
                    "p_value": t_two_sided_p(t, n - 2)})
    return out


def screen_categorical(df: DataFrame, y: str, by: str) -> dict:
    """Share of variance between groups and its F-test p-value, from one
    small per-group aggregate."""
    rows = df.filter(is_finite(y) & F.col(by).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("m"), F.var_pop(y).alias("v")).collect()
    n = sum(r["n"] for r in rows)
    g = len(rows)
    if n == 0:
        return {"n": 0, "slope": None, "r2": None, "p_value": None}
    grand = sum(r["n"] * r["m"] for r in rows) / n
    ssb = sum(r["n"] * (r["m"] - grand) ** 2 for r in rows)
    ssw = sum(r["n"] * r["v"] for r in rows)
    tss = ssb + ssw
    r2 = ssb / tss if tss > 0 else None
    if g > 1 and n > g and ssw > 0:
        p = f_upper_p((ssb / (g - 1)) / (ssw / (n - g)), g - 1, n - g)
    else:
        p = None
    return {"n": n, "slope": None, "r2": r2, "p_value": p}
