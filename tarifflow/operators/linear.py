"""Least squares and the Tweedie GLM on treatment-coded rating factors.

The heavy work is distributed: every pass over the rows builds each Arrow
batch's design matrix with NumPy inside the task and adds up its Gram
matrix; the partial matrices are summed by Spark (one small shuffle keyed by
matrix entry), so the driver only ever sees k x k numbers. The driver solves
the k x k systems. Scoring with fitted coefficients is a plain column
expression and runs inside whole-stage code generation.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tarifflow.functions.distributions import (
    f_upper_tail,
    normal_two_sided_p,
    student_t_quantile,
    student_t_two_sided_p,
)

Z_975 = 1.959964


def plain(row: tuple) -> tuple:
    """A result row with NumPy scalars turned into Python numbers."""
    return tuple(v.item() if isinstance(v, np.generic) else v for v in row)


@dataclass(frozen=True)
class Design:
    """Treatment coding: intercept, one indicator per non-reference level, then numbers."""
    categorical: tuple[str, ...]
    levels: tuple[tuple[str, ...], ...]   # per categorical factor, sorted; the first is the reference
    numeric: tuple[str, ...]

    @property
    def terms(self) -> list[tuple[str, str | None, str | None]]:
        out: list[tuple[str, str | None, str | None]] = [("Intercept", None, None)]
        for f, lv in zip(self.categorical, self.levels):
            out += [(f"{f}={v}", f, v) for v in lv[1:]]
        out += [(n, n, None) for n in self.numeric]
        return out

    @property
    def k(self) -> int:
        return len(self.terms)

    def coded(self, df: DataFrame) -> DataFrame:
        """``df`` with numbers for levels, -1 if unseen or missing: text is slow to hand to Python in every pass."""
        return df.withColumns({f: F.coalesce(F.create_map(*(F.lit(v) for pair in zip(lv, range(len(lv))) for v in pair))[F.col(f)],
                                             F.lit(-1)) for f, lv in zip(self.categorical, self.levels) if lv})

    def matrix(self, pdf: pd.DataFrame) -> np.ndarray:
        """The design matrix of a pandas batch, as it is or :meth:`coded`; unseen levels leave all their indicators at 0."""
        n = len(pdf)
        x = np.zeros((n, self.k))
        x[:, 0] = 1.0
        col = 1
        for f, lv in zip(self.categorical, self.levels):
            coded = pd.api.types.is_integer_dtype(pdf[f])
            codes = pdf[f].to_numpy() if coded else pd.Categorical(pdf[f], categories=list(lv)).codes
            rows = np.nonzero(codes >= 1)[0]
            x[rows, col + codes[rows] - 1] = 1.0
            col += len(lv) - 1
        for nme in self.numeric:
            x[:, col] = pdf[nme].to_numpy(dtype=float)
            col += 1
        return x

    def known(self, pdf: pd.DataFrame) -> np.ndarray:
        """Whether each row has all its numbers and only levels of the design."""
        return np.logical_and.reduce([pdf[f].isin(lv).to_numpy() for f, lv in zip(self.categorical, self.levels)]
                                     + [pdf[n].notna().to_numpy() for n in self.numeric])

    def linear_predictor(self, beta: np.ndarray) -> Column:
        """``x'b`` as a column; NULL when a factor is NULL or a level is not in the design."""
        expr = F.lit(float(beta[0]))
        i = 1
        for f, lv in zip(self.categorical, self.levels):
            # One lookup per factor: a branch per level makes code too long for the JVM to compile.
            effects = [0.0, *map(float, beta[i:i + len(lv) - 1])]
            expr = expr + F.create_map(*(F.lit(v) for pair in zip(lv, effects) for v in pair))[F.col(f)]
            i += len(lv) - 1
        for nme in self.numeric:
            expr = expr + F.lit(float(beta[i])) * F.col(nme).cast("double")
            i += 1
        return expr


def design_of(df: DataFrame, categorical: list[str], numeric: list[str]) -> Design:
    """The design of complete rows: levels present, in code-point order."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("f"), F.col(f).cast("string").alias("v")) for f in categorical
    ])).alias("u")).select("u.*").distinct()
    found: dict[str, list[str]] = {f: [] for f in categorical}
    for r in long.collect():
        found[r["f"]].append(r["v"])
    levels = tuple(tuple(sorted(found[f])) for f in categorical)
    return Design(tuple(categorical), levels, tuple(numeric))


def complete_rows(df: DataFrame, factors: list[str]) -> DataFrame:
    return df.dropna(subset=factors)


def _sum_matrices(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the per-partition arrays of ``parts`` entry by entry on Spark."""
    summed = (parts.select(F.posexplode("stats").alias("i", "v")).groupBy("i")
              .agg(F.sum("v").alias("v")).collect())
    out = np.zeros(size)
    for r in summed:
        out[r["i"]] = r["v"]
    return out


def _weights(pdf: pd.DataFrame, weight: str | None) -> np.ndarray:
    return np.ones(len(pdf)) if weight is None else pdf[weight].to_numpy(dtype=float)


def gram(df: DataFrame, design: Design, y: str, weight: str | None = None) -> dict[str, np.ndarray | float]:
    """X'VX, X'Vy, the row count, and the sums of v and v y, from one distributed pass; v is the weight or 1."""
    k = design.k
    cols = dict.fromkeys([*design.categorical, *design.numeric, y, *([weight] if weight else [])])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        xtx, xty, s = np.zeros((k, k)), np.zeros(k), np.zeros(3)
        for pdf in batches:
            x, v = design.matrix(pdf), _weights(pdf, weight)
            vy = v * pdf[y].to_numpy(dtype=float)
            xtx += (x * v[:, None]).T @ x
            xty += x.T @ vy
            s += [len(vy), v.sum(), vy.sum()]
        yield pd.DataFrame({"stats": [np.concatenate([xtx.ravel(), xty, s]).tolist()]})

    parts = design.coded(df.select(*cols)).mapInPandas(partial, "stats array<double>")
    v = _sum_matrices(parts, k * k + k + 3)
    return {"xtx": v[:k * k].reshape(k, k), "xty": v[k * k:k * k + k], "n": v[-3],
            "weight": v[-2], "sum_y": v[-1]}


@dataclass
class OlsFit:
    design: Design
    beta: np.ndarray
    xtx_inv: np.ndarray
    n: int
    rss: float
    tss: float
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return self.design.k

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def s2(self) -> float:
        return self.rss / self.df_resid

    def coefficients(self) -> list[tuple]:
        se = np.sqrt(self.s2 * np.diag(self.xtx_inv))
        q = student_t_quantile(0.975, self.df_resid)
        out = []
        for (term, _, _), b, s in zip(self.design.terms, self.beta, se):
            t = b / s if s > 0 else float("nan")
            out.append(plain((term, b, s, t, student_t_two_sided_p(t, self.df_resid),
                              b - q * s, b + q * s)))
        return out

    def statistics(self) -> tuple:
        n, k = self.n, self.k
        df_model, df_resid = k - 1, n - k
        r2 = 1.0 - self.rss / self.tss
        adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid
        f = ((self.tss - self.rss) / df_model) / (self.rss / df_resid)
        ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(self.rss / n) + 1.0)
        return plain((n, df_model, df_resid, r2, adj, f, f_upper_tail(f, df_model, df_resid), ll,
                      2 * k - 2 * ll, k * math.log(n) - 2 * ll))


def inverse(gram_matrix: np.ndarray) -> np.ndarray:
    """The (pseudo-)inverse of a Gram matrix, taken after its columns are scaled to equal length."""
    scale = np.sqrt(np.diag(gram_matrix))
    scale = np.outer(scale, scale)
    scale[scale == 0] = 1.0
    return np.linalg.pinv(gram_matrix / scale, rcond=1e-14, hermitian=True) / scale


def fit_ols(df: DataFrame, design: Design, y: str, weight: str | None = None) -> OlsFit:
    """Least squares, unweighted unless ``weight`` is named: one Gram pass, a k x k solve, one residual pass.

    The residual sum of squares is summed directly rather than expanded from
    the Gram matrix, which would cancel catastrophically on loss-sized targets.
    """
    g = gram(df, design, y, weight)
    xtx_inv = inverse(g["xtx"])
    beta = xtx_inv @ g["xty"]
    beta += xtx_inv @ (g["xty"] - g["xtx"] @ beta)
    mean_y = g["sum_y"] / g["weight"]
    fitted, v = design.linear_predictor(beta), F.col(weight) if weight else F.lit(1.0)
    r = df.agg(F.sum(v * F.pow(F.col(y) - fitted, 2)).alias("rss"),
               F.sum(v * F.pow(F.col(y) - F.lit(mean_y), 2)).alias("tss")).first()
    return OlsFit(design, beta, xtx_inv, int(g["n"]), float(r["rss"]), float(r["tss"]))


DIAGNOSTIC_SCHEMA = ("IDpol long, fitted double, residual double, leverage double, "
                     "student_resid double, sqrt_abs_student double, cooks double")


def ols_diagnostics(df: DataFrame, fit: OlsFit, y: str, key: str = "IDpol") -> DataFrame:
    """Per row: fitted, residual, leverage ``x'(X'X)^-1 x``, studentized residual, Cook's distance."""
    design, beta, a = fit.design, fit.beta, fit.xtx_inv
    s, k = math.sqrt(fit.s2), fit.k
    cols = [key] + list(design.categorical) + list(design.numeric) + [y]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = design.matrix(pdf)
            fitted = x @ beta
            e = pdf[y].to_numpy(dtype=float) - fitted
            h = ((x @ a) * x).sum(axis=1)
            t = e / (s * np.sqrt(1.0 - h))
            yield pd.DataFrame({key: pdf[key].to_numpy(), "fitted": fitted, "residual": e,
                                "leverage": h, "student_resid": t,
                                "sqrt_abs_student": np.sqrt(np.abs(t)),
                                "cooks": t * t * h / (k * (1.0 - h))})

    return df.select(*cols).mapInPandas(score, DIAGNOSTIC_SCHEMA.replace("IDpol", key))


@dataclass
class GlmFit:
    design: Design
    power: float
    beta: np.ndarray
    cov_unscaled: np.ndarray
    n: int
    deviance: float
    pearson_chi2: float
    iterations: int
    converged: bool

    @property
    def k(self) -> int:
        return self.design.k

    @property
    def dispersion(self) -> float:
        return self.pearson_chi2 / (self.n - self.k)

    def coefficients(self) -> list[tuple]:
        se = np.sqrt(self.dispersion * np.diag(self.cov_unscaled))
        out = []
        for (term, _, _), b, s in zip(self.design.terms, self.beta, se):
            z = b / s if s > 0 else float("nan")
            out.append(plain((term, b, s, z, normal_two_sided_p(z), b - Z_975 * s, b + Z_975 * s,
                              math.exp(b))))
        return out

    def statistics(self) -> tuple:
        return plain((self.n, self.k - 1, self.n - self.k, self.deviance, self.pearson_chi2,
                      self.dispersion, bool(self.converged)))


@dataclass(frozen=True)
class Target:
    """What a model is fitted to: a column, and a column of case weights if it has any."""
    y: str
    weight: str | None = None


def _blocks(df: DataFrame, design: Design, targets: list[Target]) -> RDD:
    """What the passes of a fit read, as pickled pandas batches: handing rows to Python costs more than a pass's sums."""
    cols = dict.fromkeys([*design.categorical, *design.numeric, *(t.y for t in targets),
                          *(t.weight for t in targets if t.weight)])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"block": [pickle.dumps(pdf, pickle.HIGHEST_PROTOCOL)]})

    return design.coded(df.select(*cols)).mapInPandas(pack, "block binary").rdd.map(lambda row: bytes(row["block"]))


def _likelihood_pass(blocks: RDD, design: Design, targets: list[Target], power: float, betas: list[np.ndarray],
                     expected: bool = False) -> list[dict]:
    """Sums over the rows for each target at its ``beta``, all from one distributed pass.

    ``score`` is X'V(y - mu) mu^(1-p) with V the case weights. ``information`` is minus its derivative or, if
    ``expected`` is asked for, X'WX with W = v mu^(2-p). With them come the row count, the deviance and the
    Pearson chi-square.
    """
    k, p, size = design.k, power, design.k ** 2 + design.k + 3

    def partial(own_blocks: Iterator[bytes]) -> Iterator[np.ndarray]:
        sums = np.zeros((len(targets), size))
        for pdf in map(pickle.loads, own_blocks):
            x = design.matrix(pdf)
            for own, target, beta in zip(sums, targets, betas):
                yy, v = pdf[target.y].to_numpy(dtype=float), _weights(pdf, target.weight)
                with np.errstate(over="ignore", invalid="ignore"):
                    eta = x @ beta  # powers of the mean are taken as exponentials, which are several times faster
                    a, b = v * np.exp((2.0 - p) * eta), v * yy * np.exp((1.0 - p) * eta)
                    w = a if expected else (2.0 - p) * a + (p - 1.0) * b
                    full = v * np.power(np.maximum(yy, 0.0), 2.0 - p) / ((1 - p) * (2 - p))
                    own[:k * k] += ((x * w[:, None]).T @ x).ravel()
                    own[k * k:-3] += x.T @ (b - a)
                    own[-3:] += [len(yy), 2.0 * (full - b / (1 - p) + a / (2 - p)).sum(), (v * (yy - np.exp(eta)) ** 2 * np.exp(-p * eta)).sum()]
        yield sums

    found = blocks.mapPartitions(partial).treeReduce(np.add)
    return [{"information": v[:k * k].reshape(k, k), "score": v[k * k:-3], "n": v[-3], "deviance": v[-2], "pearson": v[-1]}
            for v in found]


@dataclass
class _Ascent:
    """The state of one model's Newton steps."""
    beta: np.ndarray
    now: dict
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    gain: float = 0.0
    size: float = 1.0
    steps: int = 0
    active: bool = True
    converged: bool = False

    def aim(self) -> None:
        self.step, self.size = inverse(self.now["information"]) @ self.now["score"], 1.0
        self.gain = float(self.step @ self.now["score"])

    def take(self, new: dict, max_iter: int, tol: float) -> None:
        """Takes the step that led to ``new``, or halves it if the deviance rose."""
        if new["deviance"] <= self.now["deviance"] * (1 + 1e-12):
            self.beta, self.now, self.steps = self.beta + self.size * self.step, new, self.steps + 1
            self.converged = self.size == 1.0 and self.gain <= tol * new["deviance"]
            self.active = not self.converged and self.steps < max_iter
            self.aim()
        else:
            self.size /= 2
            self.active = self.size > 1e-12


def fit_tweedie_glms(df: DataFrame, design: Design, targets: list[Target], power: float = 1.85, max_iter: int = 100,
                     tol: float = 1e-16) -> list[GlmFit]:
    """Tweedie GLMs with log link, one per target, by Newton's method; each step of all of them is one pass.

    For powers between 1 and 2 the deviance is convex in the coefficients, so a step that raises it, or
    makes it non-finite, is halved until it doesn't. A fit has converged when the step before the last was
    expected to lower the deviance by no more than ``tol`` of it; the last step then squares the error. If
    no part of a step helps, or ``max_iter`` steps were taken, the last good estimate is returned as not
    converged. Each fit equals the one that its target gets alone, and leaves the passes once it is done.
    Cache ``df``.
    """
    weight = lambda t: F.col(t.weight) if t.weight else F.lit(1.0)
    means = df.agg(*(F.try_divide(F.sum(weight(t) * F.col(t.y)), F.sum(weight(t))).alias(str(i))
                     for i, t in enumerate(targets))).first()
    starts = [np.zeros(design.k) for _ in targets]
    for start, mean in zip(starts, means):
        start[0] = math.log(mean) if mean and mean > 0 else 0.0
    blocks = _blocks(df, design, targets).persist(StorageLevel.MEMORY_AND_DISK)
    ascents = [_Ascent(*pair) for pair in zip(starts, _likelihood_pass(blocks, design, targets, power, starts))]
    for ascent in ascents:
        ascent.aim()
    while at := [i for i, a in enumerate(ascents) if a.active]:
        tried = _likelihood_pass(blocks, design, [targets[i] for i in at], power,
                                 [ascents[i].beta + ascents[i].size * ascents[i].step for i in at])
        for i, new in zip(at, tried):
            ascents[i].take(new, max_iter, tol)
    final = _likelihood_pass(blocks, design, targets, power, [a.beta for a in ascents], expected=True)
    blocks.unpersist()
    return [GlmFit(design, power, a.beta, inverse(end["information"]), int(end["n"]), float(end["deviance"]),
                   float(end["pearson"]), a.steps, a.converged) for a, end in zip(ascents, final)]


def fit_tweedie_glm(df: DataFrame, design: Design, y: str, power: float = 1.85, max_iter: int = 100,
                    tol: float = 1e-16, weight: str | None = None) -> GlmFit:
    """One Tweedie GLM, unweighted unless ``weight`` is named; see :func:`fit_tweedie_glms`."""
    return fit_tweedie_glms(df, design, [Target(y, weight)], power, max_iter, tol)[0]


def with_predictions(df: DataFrame, design: Design, log_link: dict[str, np.ndarray],
                     linear: dict[str, np.ndarray] | None = None) -> DataFrame:
    """Adds a column per named set of coefficients: exp(x'b), and x'b for those in ``linear``.

    The design matrix of a batch serves all models. Rows with a missing factor or an unknown level get nulls.
    """
    linear = linear or {}
    names = [*log_link, *linear]
    betas = np.column_stack([*log_link.values(), *linear.values()])
    schema = StructType([*df.schema.fields, *(StructField(name, DoubleType()) for name in names)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = design.matrix(pdf) @ betas
            found[:, :len(log_link)] = np.exp(found[:, :len(log_link)])
            found[~design.known(pdf)] = np.nan
            yield pd.concat([pdf, pd.DataFrame(found, columns=names, index=pdf.index)], axis=1)

    return df.mapInPandas(score, schema)
