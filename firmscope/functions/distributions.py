"""Tail probabilities for test statistics, applied to aggregated results only.

SciPy is not assumed.  The Student t, F and binomial tails all reduce to the
regularized incomplete beta function, evaluated by its continued fraction;
the chi-square tail with one degree of freedom is ``erfc``.
"""

from __future__ import annotations

import math


def _beta_fraction(a: float, b: float, x: float) -> float:
    """``1 / (1 + d1 / (1 + d2 / ...))``, worked out from the innermost term outwards.

    The number of terms doubles until the value settles; for ``x`` below the
    mean of the distribution that takes about the square root of ``a + b``."""

    def d(n: int) -> float:
        m, odd = divmod(n, 2)
        if odd:
            return -(a + m) * (a + b + m) * x / ((a + n - 1) * (a + n))
        return m * (b - m) * x / ((a + n - 1) * (a + n))

    terms, before = 32, math.inf
    while True:
        below = 1.0
        for n in range(terms, 0, -1):
            below = 1.0 + d(n) / below
        if abs(below - before) <= 1e-15 * abs(below) or terms >= 1 << 20:
            return 1.0 / below
        terms, before = terms * 2, below


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float | None:
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def f_upper_p(f: float, d1: float, d2: float) -> float | None:
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def binom_upper_p(k: int, n: int, p: float) -> float:
    """P(X >= k) for X ~ Binomial(n, p)."""
    if k <= 0:
        return 1.0
    if k > n:
        return 0.0
    return betainc(float(k), float(n - k + 1), p)


def beta_quantile(q: float, a: float, b: float) -> float:
    """Inverse of I_x(a, b) in x by bisection."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if betainc(a, b, mid) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-15:
            break
    return (lo + hi) / 2.0


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact two-sided binomial confidence interval for x successes in n."""
    alpha = 1.0 - level
    low = 0.0 if x == 0 else beta_quantile(alpha / 2.0, x, n - x + 1)
    high = 1.0 if x == n else beta_quantile(1.0 - alpha / 2.0, x + 1, n - x)
    return low, high


def chi2_1_upper_p(stat: float) -> float | None:
    if stat is None or math.isnan(stat):
        return None
    return math.erfc(math.sqrt(max(stat, 0.0) / 2.0))
