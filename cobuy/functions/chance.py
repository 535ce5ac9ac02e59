"""How likely chance alone makes two products meet in as many baskets."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: log(n!) minus Stirling's approximation of it, for small n.
_SMALL = np.array([0.0] + [math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - 0.5 * math.log(2 * math.pi) for n in range(1, 16)])


def _stirling_error(n: np.ndarray) -> np.ndarray:
    large = np.maximum(n, 16.0)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * large ** 2)) / large ** 2) / large ** 2) / large
    return np.where(n < 16, _SMALL[np.minimum(n, 15).astype(int)], series)


def _log_binomial(k: np.ndarray, n: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Log of the chance of ``k`` successes in ``n`` trials, exact for large numbers too (Loader, 2000)."""
    def deviance(x, mean):
        d = (x - mean) / mean
        return mean * ((1 + d) * np.log1p(d) - d)

    inner = np.clip(k, 1, np.maximum(n - 1, 1))
    rest = np.maximum(n - inner, 1)
    middle = (_stirling_error(n) - _stirling_error(inner) - _stirling_error(rest) - deviance(inner, n * share)
              - deviance(rest, n * (1 - share)) + 0.5 * np.log(np.maximum(n, 1) / (2 * math.pi * inner * rest)))
    return np.where(k == 0, n * np.log1p(-share), np.where(k == n, n * np.log(share), middle))


def _series(k: np.ndarray, a: np.ndarray, b: np.ndarray, total: np.ndarray, step: int) -> np.ndarray:
    """The sum of the chances from ``k`` on, upwards or downwards, as a multiple of the chance of ``k``."""
    found, term, at = np.ones(len(k)), np.ones(len(k)), k.copy()
    left = np.arange(len(k))
    while len(left):
        x, p, q, n = at[left], a[left], b[left], total[left]
        if step > 0:
            ratio = (p - x) * (q - x) / ((x + 1) * (n - p - q + x + 1))
        else:
            ratio = x * (n - p - q + x) / ((p - x + 1) * (q - x + 1))
        term[left] *= ratio
        found[left] += term[left]
        at[left] += step
        left = left[term[left] > 1e-17 * found[left]]
    return found


def log10_tail(both, a, b, total) -> np.ndarray:
    """Base-10 log of the chance that ``b`` baskets drawn from ``total`` include at least ``both`` of ``a`` given ones.

    The sum runs away from the expected number, so its terms shrink; their number grows with the square root of ``b``.
    """
    a, b = np.minimum(a, b).astype(float), np.maximum(a, b).astype(float)
    both, total = np.asarray(both, float), np.asarray(total, float)
    out = np.zeros(len(both))
    upper = (both > a * b / total) & (b < total)
    lower = ~upper & (both > np.maximum(0, a + b - total))
    for part, step in ((upper, 1), (lower, -1)):
        p, q, n = a[part], b[part], total[part]
        k = both[part] - (step < 0)
        share = q / n
        log = (_log_binomial(k, p, share) + _log_binomial(q - k, n - p, share) - _log_binomial(q, n, share)
               + np.log(_series(k, p, q, n, step)))
        out[part] = log if step > 0 else np.log1p(-np.minimum(np.exp(log), 1 - 1e-16))
    return np.minimum(out, 0) / math.log(10)


def log10_chance(both: Column, a: Column, b: Column, total: int) -> Column:
    """``log10_tail`` of count columns."""
    @F.pandas_udf("double")
    def chance(n: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(log10_tail(n.to_numpy(), x.to_numpy(), y.to_numpy(), np.full(len(n), total)))

    return chance(both, a, b)
