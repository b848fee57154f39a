"""Statistical helpers that Spark SQL lacks.

Spark has no Student t distribution.  The two-sided p-value of a t statistic
is ``I_x(df/2, 1/2)`` with ``x = df / (df + t^2)``, where ``I`` is the
regularised incomplete beta function, evaluated here with its continued
fraction (modified Lentz method).  It is applied with a pandas UDF to the
few rows of a fitted summary, never to fact rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_EPS = 1e-15
_TINY = 1e-300


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """``I_x(a, b)`` for ``0 <= x <= 1``."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not (df > 0):
        return None
    if math.isnan(t) or math.isnan(df):
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [t_two_sided_p(None if pd.isna(a) else float(a),
                         None if pd.isna(b) else float(b))
           for a, b in zip(t, df)]
    return pd.Series(np.array(out, dtype="float64"))


def t_test_p_value(t: Column, df: Column) -> Column:
    """Column of two-sided p-values (null where ``t`` or ``df`` is null)."""
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  _t_p_udf(t.cast("double"), df.cast("double")))


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson correlation ``r`` over ``n`` pairs."""
    df = n.cast("double") - F.lit(2.0)
    t = r * F.sqrt(F.try_divide(df, F.lit(1.0) - r * r))
    p_exact = F.when(F.abs(r) >= 1.0, F.lit(0.0))
    return F.when(r.isNull() | (df <= 0), None).otherwise(
        F.coalesce(p_exact, t_test_p_value(t, df)))
