"""Special functions Spark SQL lacks (normal distribution, log-gamma,
Student-t tails, the exact Kolmogorov-Smirnov distribution) as plain
Python/NumPy helpers and as Arrow-batched pandas UDFs.

The UDFs are only applied to small per-group summary rows or to one value per
row of a bounded series; the heavy aggregations stay in Spark SQL.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_STD_NORMAL = NormalDist()


# --------------------------------------------------------------------------
# Scalar helpers
# --------------------------------------------------------------------------

def normal_cdf_values(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function of a whole array.

    Near the centre the series x + x^3/3 + x^5/(3*5) + ... times the density is
    added to one half; far out the tail is the density over the continued
    fraction x + 1/(x + 2/(x + ...)).
    """
    x = np.asarray(x, np.float64)
    far = np.minimum(np.abs(x), 40.0)
    density = np.exp(-far * far / 2) / math.sqrt(2 * math.pi)
    near = np.minimum(far, 5.0)
    term, total = near, near
    for k in range(3, 201, 2):
        term = term * near * near / k
        total = total + term
    fraction = out = np.maximum(far, 5.0)
    for k in range(60, 0, -1):
        fraction = out + k / fraction
    tail = np.where(far > 5, density / fraction, 0.5 - density * total)
    return np.where(np.isnan(x), np.nan, np.where(x > 0, 1 - tail, tail))


def normal_cdf_value(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def normal_ppf_value(p: float) -> float:
    if p is None or not (0.0 < p < 1.0):
        return float("nan")
    return _STD_NORMAL.inv_cdf(p)


def incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta function I_x(a, b) of whole arrays.

    Evaluates the continued fraction 1/(1 + d1/(1 + d2/(1 + ...))) of
    DLMF 8.17.22 from the inside out, on the side of the distribution where it
    converges fast: the terms needed grow with the root of the parameters.
    """
    a, b, x = np.broadcast_arrays(*(np.asarray(v, np.float64) for v in (a, b, x)))
    upper = x > (a + 1) / (a + b + 2)
    p, q, y = np.where(upper, b, a), np.where(upper, a, b), np.clip(np.where(upper, 1 - x, x), 0, 1)
    fraction = np.ones_like(y)
    for m in range(60 + 5 * int(np.sqrt(np.max(a + b, initial=1.0))), -1, -1):
        if m:
            even = m * (q - m) * y / ((p + 2 * m - 1) * (p + 2 * m))
        odd = -(p + m) * (p + q + m) * y / ((p + 2 * m) * (p + 2 * m + 1))
        fraction = 1 + odd / fraction
        if m:
            fraction = 1 + even / fraction
    log_beta = np.reshape([math.lgamma(u) + math.lgamma(v) - math.lgamma(u + v)
                           for u, v in zip(p.ravel(), q.ravel())], p.shape)
    with np.errstate(divide="ignore"):
        tail = np.exp(p * np.log(y) + q * np.log1p(-y) - log_beta) / (p * fraction)
    return np.where(upper, 1 - tail, tail)


def t_two_sided_p_value(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """2 P(T > |t|) for a Student t with ``df`` degrees of freedom; NaN where
    either is missing or ``df`` is not positive."""
    t, df = np.broadcast_arrays(np.asarray(t, np.float64), np.asarray(df, np.float64))
    known = ~np.isnan(t) & (df > 0)
    df = np.where(known, df, 1.0)
    return np.where(known, incomplete_beta(df / 2, 0.5, df / (df + np.where(known, t, 0.0) ** 2)), np.nan)


def t_quantile_values(p: float, df: np.ndarray) -> np.ndarray:
    """Value below which a Student t with ``df`` degrees of freedom falls with
    probability ``p``; NaN where ``df`` is missing or not positive.

    From 50 degrees on, the expansion around the normal quantile in powers of
    1/df is exact to about 1e-7.  Below, y = df / (df + t^2) is found by halving,
    on a log scale, since with few degrees t can be of any size.
    """
    df = np.asarray(df, np.float64)
    known = df > 0
    v = np.where(known, df, 1.0)
    z = _STD_NORMAL.inv_cdf(p)
    result = (z + (z**3 + z) / (4 * v) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * v**2)
              + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * v**3))
    few = v < 50
    if few.any():
        half = v[few] / 2
        low, high = np.full(half.shape, -690.0), np.zeros(half.shape)
        for _ in range(60):
            middle = (low + high) / 2
            below = incomplete_beta(half, 0.5, np.exp(middle)) < 2 * min(p, 1 - p)
            low, high = np.where(below, middle, low), np.where(below, high, middle)
        result[few] = math.copysign(1.0, p - 0.5) * np.sqrt(v[few] * np.expm1(-(low + high) / 2))
    return np.where(known, result, np.nan)


def ks_cdf_value(n: int, d: float) -> float:
    """P(D_n < d) for the two-sided one-sample Kolmogorov-Smirnov statistic,
    exact for finite n.

    The number of values up to t follows a Poisson process of rate n that has
    reached n at t = 1.  The statistic stays below d while that number is within
    n d of n t.  The whole numbers allowed change only where n t +- n d is whole,
    so the process is followed from one such t to the next: numbers that have
    become too small drop out, new values arrive, and numbers that are too large
    drop out.
    """
    if d <= 0:
        return 0.0
    if d >= 1:
        return 1.0
    band = n * d
    steps = np.arange(n + 1)
    changes = np.unique(np.concatenate([steps + band, steps - band, [0, n]]))
    changes = changes[(changes >= 0) & (changes <= n)]
    within, first = np.ones(1), 0  # chance of first, first + 1, ... values, the band kept so far
    for start, end in zip(changes[:-1], changes[1:]):
        if end - start < 1e-12 * n:
            continue  # one change, told apart by rounding
        middle = (start + end) / 2
        low, high = max(math.ceil(middle - band), 0), min(math.floor(middle + band), n)
        within, first = within[max(low - first, 0):], max(low, first)
        if high < first or not len(within):
            return 0.0
        arriving = np.exp(np.cumsum(np.log(np.append(1.0, (end - start) / np.arange(1, high - first + 1)))) - (end - start))
        within = np.convolve(within, arriving)[:high - first + 1]
    if first + len(within) <= n:
        return 0.0
    reached = math.exp(n * math.log(n) - n - math.lgamma(n + 1))
    return float(within[n - first] / reached)


def ks_p_value(n: int, d: float) -> float:
    """Two-sided p-value of the one-sample statistic ``d`` for ``n`` points."""
    return min(1.0, max(0.0, 1.0 - ks_cdf_value(n, d)))


# --------------------------------------------------------------------------
# Student-t maximum likelihood
# --------------------------------------------------------------------------

def t_log_likelihood_value(x: np.ndarray, df: float, loc: float, scale: float) -> float:
    z = (x - loc) / scale
    n = len(x)
    const = (math.lgamma((df + 1) / 2) - math.lgamma(df / 2)
             - 0.5 * math.log(df * math.pi) - math.log(scale))
    return n * const - (df + 1) / 2 * float(np.sum(np.log1p(z * z / df)))


def _loc_scale_given_df(x, df, loc, scale, tol=1e-14, max_iter=2000):
    """EM steps for location and scale with the degrees of freedom fixed;
    each step raises the likelihood.  Dividing by the sum of the weights, which
    is the number of values at the maximum, takes far fewer steps than dividing
    by that number (parameter-expanded EM)."""
    for _ in range(max_iter):
        z2 = ((x - loc) / scale) ** 2
        w = (df + 1) / (df + z2)
        new_loc = float(np.sum(w * x) / np.sum(w))
        new_scale = math.sqrt(float(np.sum(w * (x - new_loc) ** 2) / np.sum(w)))
        done = (abs(new_loc - loc) <= tol * (abs(loc) + scale)
                and abs(new_scale - scale) <= tol * scale)
        loc, scale = new_loc, new_scale
        if done:
            break
    return loc, scale


def fit_student_t_values(x: np.ndarray, lo_df: float = 1e-2, hi_df: float = 1e6,
                         tol: float = 1e-9, step_tol: float = 1e-14) -> tuple[float, float, float, float]:
    """Maximum-likelihood (df, loc, scale, log_likelihood) of a Student t.

    Location and scale are profiled out by EM for each df, and the profile
    likelihood is maximised over log(df) by golden-section search, to within
    ``tol``; EM stops at relative steps below ``step_tol``.  Returns NaNs when
    the sample has fewer than 3 distinct values.
    """
    x = np.asarray(x, dtype=float)
    x = x[~np.isnan(x)]
    if len(np.unique(x)) < 3:
        nan = float("nan")
        return nan, nan, nan, nan
    state = {"loc": float(np.mean(x)), "scale": float(np.std(x, ddof=1))}

    def profile(log_df):
        df = math.exp(log_df)
        loc, scale = _loc_scale_given_df(x, df, state["loc"], state["scale"], step_tol)
        state["loc"], state["scale"] = loc, scale
        return t_log_likelihood_value(x, df, loc, scale), loc, scale

    a, b = math.log(lo_df), math.log(hi_df)
    g = (math.sqrt(5) - 1) / 2
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = profile(c)[0], profile(d)[0]
    while b - a > tol:
        if fc >= fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = profile(c)[0]
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = profile(d)[0]
    best = (a + b) / 2
    ll, loc, scale = profile(best)
    return math.exp(best), loc, scale, ll


# --------------------------------------------------------------------------
# Arrow-batched UDFs
# --------------------------------------------------------------------------

@pandas_udf(DoubleType())
def normal_cdf(x: pd.Series) -> pd.Series:
    """Standard normal distribution function."""
    return pd.Series(normal_cdf_values(x.to_numpy(np.float64, na_value=np.nan)))


@pandas_udf(DoubleType())
def normal_ppf(p: pd.Series) -> pd.Series:
    """Standard normal quantile function."""
    return pd.Series([normal_ppf_value(v) if pd.notna(v) else None for v in p],
                     dtype="float64")


@pandas_udf(DoubleType())
def log_gamma(x: pd.Series) -> pd.Series:
    return pd.Series([math.lgamma(v) if pd.notna(v) and v > 0 else None for v in x],
                     dtype="float64")


@pandas_udf(DoubleType())
def t_two_sided_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student-t tail probability 2 P(T > |t|)."""
    return pd.Series(t_two_sided_p_value(t.to_numpy(np.float64, na_value=np.nan),
                                         df.to_numpy(np.float64, na_value=np.nan)))


@pandas_udf(DoubleType())
def ks_two_sided_p(d: pd.Series, n: pd.Series) -> pd.Series:
    """Exact two-sided Kolmogorov-Smirnov p-value of statistic d for n points."""
    out = [ks_p_value(int(b), float(a)) if pd.notna(a) and pd.notna(b) and b > 0 else None
           for a, b in zip(d, n)]
    return pd.Series(out, dtype="float64")
