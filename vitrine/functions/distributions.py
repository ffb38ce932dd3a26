"""Tail probabilities and normal scores as column expressions.

Spark has no t, F or normal distribution functions.  Statistical tests here
first reduce samples to a few moments per slice with ordinary aggregations;
the resulting rows are tiny, so the special functions are evaluated on them
through ``reflect`` into Apache Commons Math, which ships with Spark.
The inverse normal CDF uses Wichura's AS 241 (PPND16) rational
approximations as plain arithmetic, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _dbl(c: Column) -> Column:
    return c.cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), NULL when any input is NULL."""
    call = F.call_function("reflect", F.lit(_BETA), F.lit("regularizedBeta"),
                           _dbl(x), _dbl(a), _dbl(b))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), call.cast("double"))


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    dfd = _dbl(df)
    x = dfd / (dfd + t * t)
    return F.when(t.isNotNull() & (df > 0), regularized_beta(x, dfd / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail probability of the F distribution with (d1, d2) degrees of freedom."""
    d1d, d2d = _dbl(d1), _dbl(d2)
    x = d2d / (d2d + d1d * f)
    return F.when(f.isNotNull() & (d1 > 0) & (d2 > 0),
                  regularized_beta(x, d2d / 2.0, d1d / 2.0))


def erfc(x: Column) -> Column:
    call = F.call_function("reflect", F.lit(_ERF), F.lit("erfc"), _dbl(x))
    return F.when(x.isNotNull(), call.cast("double"))


def normal_upper_p(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * erfc(z / math.sqrt(2.0))


# Wichura (1988), algorithm AS 241, PPND16: coefficients of the rational
# approximations for the central region (|q| <= 0.425) and the two tails.
_A = [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
      13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
      33430.575583588128105, 2509.0809287301226727]
_B = [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
      21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
      5226.495278852545925]
_C = [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
      3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
      0.0227238449892691845833, 7.7454501427834140764e-4]
_D = [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
      0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
      1.05075007164441684324e-9]
_E = [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
      0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
      7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
      2.04426310338993978564e-15]


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def with_normal_quantile(df, p: str, out: str):
    """Adds ``out`` = inverse normal CDF of column ``p`` in small staged projections.

    Staging keeps each projected expression small (the rational
    approximations would otherwise repeat their argument subtree many times).
    """
    q = F.col(p) - 0.5
    staged = (df.withColumn(f"_{out}_q", q)
              .withColumn(f"_{out}_rc", 0.180625 - F.col(f"_{out}_q") * F.col(f"_{out}_q"))
              .withColumn(f"_{out}_rt", F.sqrt(-F.log(F.least(F.col(p), 1.0 - F.col(p))))))
    qc, rc, rt = F.col(f"_{out}_q"), F.col(f"_{out}_rc"), F.col(f"_{out}_rt")
    staged = (staged.withColumn(f"_{out}_near", rt - 1.6).withColumn(f"_{out}_far", rt - 5.0))
    near, far = F.col(f"_{out}_near"), F.col(f"_{out}_far")
    central = qc * _poly(_A, rc) / _poly(_B, rc)
    tail = F.when(rt <= 5.0, _poly(_C, near) / _poly(_D, near)).otherwise(_poly(_E, far) / _poly(_F, far))
    signed_tail = F.when(qc < 0, -tail).otherwise(tail)
    value = F.when((F.col(p) > 0) & (F.col(p) < 1),
                   F.when(F.abs(qc) <= 0.425, central).otherwise(signed_tail))
    return staged.withColumn(out, value).drop(f"_{out}_q", f"_{out}_rc", f"_{out}_rt",
                                              f"_{out}_near", f"_{out}_far")


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF for 0 < p < 1 (AS 241, about 1e-16 accuracy).

    A single expression; prefer ``with_normal_quantile`` inside larger plans.
    """
    q = p - 0.5
    r_central = 0.180625 - q * q
    central = q * _poly(_A, r_central) / _poly(_B, r_central)
    r_tail = F.sqrt(-F.log(F.least(p, 1.0 - p)))
    near = _poly(_C, r_tail - 1.6) / _poly(_D, r_tail - 1.6)
    far = _poly(_E, r_tail - 5.0) / _poly(_F, r_tail - 5.0)
    tail = F.when(r_tail <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p > 0) & (p < 1),
                  F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail))
