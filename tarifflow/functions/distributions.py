"""Distribution functions for test statistics.

Scalar functions serve coefficient tables (a few dozen values on the driver);
``normal_quantile`` is vectorised for use inside Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np


def normal_two_sided_p(z: float) -> float:
    if math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    # Lentz's method for the continued fraction of the incomplete beta function.
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, df: float) -> float:
    """P(|T| > |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def student_t_quantile(prob: float, df: float) -> float:
    """The ``prob`` quantile of Student's t, for ``prob`` in (0.5, 1)."""
    lo, hi = 0.0, 1.0
    while student_t_two_sided_p(hi, df) > 2.0 * (1.0 - prob):
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_two_sided_p(mid, df) > 2.0 * (1.0 - prob):
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-14 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def f_upper_tail(f: float, df1: float, df2: float) -> float:
    """P(F > f) for the F distribution with (df1, df2) degrees of freedom."""
    if math.isnan(f) or df1 <= 0 or df2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return regularized_beta(df2 / 2.0, df1 / 2.0, df2 / (df2 + df1 * f))


# Coefficients of Wichura's algorithm AS 241 (PPND16) for the normal quantile,
# in the published order: central region (a, b), intermediate tail (c, d),
# far tail (e, f).
_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3]
_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3]
_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4]
_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9]
_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7]
_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15]


def _poly(coefs: list[float], x: np.ndarray) -> np.ndarray:
    out = np.zeros_like(x)
    for c in reversed(coefs):
        out = out * x + c
    return out


def normal_quantile(p: np.ndarray) -> np.ndarray:
    """Standard normal quantile of each ``p`` in (0, 1), by AS 241 (Wichura 1988)."""
    p = np.asarray(p, dtype=float)
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    r = 0.180625 - q[central] ** 2
    out[central] = q[central] * _poly(_A, r) / _poly(_B, r)
    tail = ~central
    rt = np.where(q[tail] < 0, p[tail], 1.0 - p[tail])
    rt = np.sqrt(-np.log(rt))
    near = rt <= 5.0
    val = np.empty_like(rt)
    r1 = rt[near] - 1.6
    val[near] = _poly(_C, r1) / _poly(_D, r1)
    r2 = rt[~near] - 5.0
    val[~near] = _poly(_E, r2) / _poly(_F, r2)
    out[tail] = np.where(q[tail] < 0, -val, val)
    return out


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function of positive values, by Stirling's series after shifting small ones up by 8."""
    small = x < 8
    z = np.where(small, x + 8, x)
    inverse_square = 1 / (z * z)
    tail = (1 / 12 - inverse_square * (1 / 360 - inverse_square * (1 / 1260 - inverse_square * (
        1 / 1680 - inverse_square * (1 / 1188 - inverse_square * 691 / 360360))))) / z
    value = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + tail
    if small.any():
        low = x[small]
        product = np.ones_like(low)
        for i in range(8):
            product *= low + i
        value[small] -= np.log(product)
    return value
