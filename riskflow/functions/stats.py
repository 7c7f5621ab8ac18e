"""Distribution tails for drift tests.

* :func:`ks_pvalue` is a JVM-side column expression: the asymptotic Kolmogorov tail
  ``Q(l) = 2 sum_k (-1)^(k-1) exp(-2 k^2 l^2)``, evaluated with its theta-function
  identity ``1 - sqrt(2 pi) / l * sum_k exp(-(2k-1)^2 pi^2 / (8 l^2))`` below ``l = 1``
  where the alternating series converges slowly.  Both forms need few terms.
* :func:`chi2_sf` and :func:`normal_two_sided` are vectorised pandas UDFs (Spark SQL has
  no incomplete gamma or error function).  They run on one row per tested column.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TERMS = 30


def ks_pvalue(lam: Column) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value ``Q(lam)``, clipped to [0, 1]."""
    small = F.lit(0.0)
    for k in range(1, _TERMS + 1):
        small = small + F.exp(-F.lit(((2 * k - 1) ** 2) * math.pi ** 2 / 8.0) / (lam * lam))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * small
    large = F.lit(0.0)
    for k in range(1, _TERMS + 1):
        large = large + F.lit(2.0 * (-1) ** (k - 1)) * F.exp(F.lit(-2.0 * k * k) * lam * lam)
    q = F.when(lam <= 0, F.lit(1.0)).when(lam < 1, small).otherwise(large)
    return F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))


def upper_gamma_regularized(a: float, x: float) -> float:
    """``Q(a, x) = Gamma(a, x) / Gamma(a)`` by series (x < a + 1) or continued fraction."""
    if x <= 0:
        return 1.0
    if a <= 0:
        return 0.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = 1.0 / a
        total = term
        n = 1
        while n < 10_000:
            term *= x / (a + n)
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
            n += 1
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_front) * h)


def chi2_survival(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    if x is None or dof is None or math.isnan(x) or dof <= 0:
        return float("nan")
    return upper_gamma_regularized(dof / 2.0, x / 2.0)


@F.pandas_udf(DoubleType())
def chi2_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    out = [None if (pd.isna(a) or pd.isna(b)) else chi2_survival(float(a), float(b))
           for a, b in zip(x, dof)]
    return pd.Series(out, dtype="float64")


@F.pandas_udf(DoubleType())
def normal_two_sided(z: pd.Series) -> pd.Series:
    vals = z.to_numpy(dtype=np.float64, na_value=np.nan)
    return pd.Series([math.erfc(abs(v) / math.sqrt(2.0)) if not math.isnan(v) else np.nan
                      for v in vals], dtype="float64")
