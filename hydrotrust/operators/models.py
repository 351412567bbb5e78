"""Statistical models: flag validation logits and the pipe growth regression.

Both fit with distributed aggregates.  The flag logits take Newton steps for
all models at once, one grouped aggregate per step whose rows are cells of
factor levels (see :func:`fit_factor_logits`); :func:`fit_logit` fits a general
logit with ``pyspark.ml``'s iteratively reweighted least squares.  The pipe
regression sums the cross-products ``X'X`` and ``X'y`` in one pass.  Only
model-sized matrices and per-cell sums reach the driver.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotrust.functions.arith import ln_positive
from hydrotrust.operators.features import add_growth
from hydrotrust.operators.panel import PANEL_KEYS

logger = logging.getLogger(__name__)

# Differences below this share of a value come from rounding.
ROUNDING = 1e-9
# Relative squared norm below which a regressor counts as collinear with earlier ones.
COLLINEAR_TOLERANCE = 1e-10

PIPE_TERMS = ("intercept", "log_pipe_spend", "pipelength_min")


# ---------------------------------------------------------------- least squares


@dataclass(frozen=True)
class OlsFit:
    """A least-squares fit: kept terms, coefficients, inverse Gram matrix and size."""

    terms: tuple[str, ...]
    beta: np.ndarray
    gram_inv: np.ndarray
    n_obs: int
    rss: float
    # Regressors are fitted as (x - centre) / spread; beta is for x itself.
    centres: tuple[float, ...]
    spreads: tuple[float, ...]

    @property
    def sigma(self) -> float | None:
        dof = self.n_obs - len(self.terms)
        if dof <= 0:
            return None
        return math.sqrt(max(self.rss, 0.0) / dof)


def _cross_products(df: DataFrame, cols: list[Column], y: Column) -> tuple[np.ndarray, np.ndarray, float, int]:
    """``X'X``, ``X'y``, ``y'y`` and ``n`` in one aggregate pass."""
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i in range(k):
        aggs.append(F.sum(cols[i] * y).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs).collect()[0]
    n = int(row["n"])
    gram = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = row[f"xy{i}"] or 0.0
        for j in range(i, k):
            gram[i, j] = gram[j, i] = row[f"xx{i}_{j}"] or 0.0
    return gram, xty, float(row["yy"] or 0.0), n


def independent_columns(gram: np.ndarray, tol: float = COLLINEAR_TOLERANCE) -> list[int]:
    """Indices of columns kept in order, dropping any that earlier columns explain.

    A column is dropped when its squared norm after projection on the kept
    columns is below ``tol`` times its own squared norm; a constant regressor
    is thus dropped next to the intercept.
    """
    kept: list[int] = []
    for j in range(gram.shape[0]):
        norm = gram[j, j]
        if norm <= 0:
            continue
        if kept:
            g_kk = gram[np.ix_(kept, kept)]
            g_kj = gram[kept, j]
            resid = norm - g_kj @ np.linalg.solve(g_kk, g_kj)
        else:
            resid = norm
        if resid > tol * norm:
            kept.append(j)
    return kept


def fit_ols(df: DataFrame, terms: dict[str, Column], y: Column) -> OlsFit | None:
    """Least squares of ``y`` on ``terms`` (first term should be the intercept column).

    Collinear terms are dropped; returns None unless rows outnumber kept terms.
    """
    names = list(terms)
    spread_aggs = [x for i, t in enumerate(names) for x in (F.avg(terms[t]).alias(f"m{i}"), F.stddev_pop(terms[t]).alias(f"s{i}"))]
    row = df.agg(*spread_aggs).collect()[0]
    centres, spreads = [], []
    for i in range(len(names)):
        centre, spread = row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0
        constant = spread <= ROUNDING * abs(centre)
        # The first term keeps its value: it is the intercept.
        centres.append(centre if i else 0.0)
        spreads.append((math.inf if constant else spread) if i else 1.0)
    cols = [_scaled(terms[t], m, s) for t, m, s in zip(names, centres, spreads, strict=True)]
    gram, xty, yy, n = _cross_products(df, cols, y)
    kept = independent_columns(gram)
    if not kept or n <= len(kept):
        return None
    g = gram[np.ix_(kept, kept)]
    b = np.linalg.solve(g, xty[kept])
    residual = y - _linear(b, [cols[i] for i in kept])
    rss = df.agg(F.sum(residual * residual)).collect()[0][0]
    rss = 0.0 if rss <= ROUNDING**2 * yy else float(rss)
    centres, spreads = (tuple(x[i] for i in kept) for x in (centres, spreads))
    beta = b / np.array(spreads)
    beta[0] -= beta[1:] @ np.array(centres[1:])
    return OlsFit(tuple(names[i] for i in kept), beta, np.linalg.inv(g), n, rss, centres, spreads)


def _scaled(col: Column, centre: float, spread: float) -> Column:
    """A regressor with mean 0 and spread 1; zero if it is constant (infinite spread)."""
    return F.lit(0.0) if math.isinf(spread) else (col - F.lit(float(centre))) / F.lit(float(spread))


def _linear(coefs, cols: list[Column]) -> Column:
    out = None
    for c, col in zip(coefs, cols, strict=True):
        term = col * F.lit(float(c))
        out = term if out is None else out + term
    return out


def ols_diagnostics(df: DataFrame, fit: OlsFit, terms: dict[str, Column], y: Column) -> DataFrame:
    """Residual, leverage ``x'(X'X)^-1 x`` and standardised residual per row.

    ``(X'X)^-1`` is at most 3×3 and is applied as literals, so the leverage is
    a plain column expression.  The standardised residual is NULL when the
    leverage is 1 or the residual scale is 0.
    """
    cols = [_scaled(terms[t], m, s) for t, m, s in zip(fit.terms, fit.centres, fit.spreads, strict=True)]
    scaled_beta = fit.beta * np.array(fit.spreads)
    scaled_beta[0] += fit.beta[1:] @ np.array(fit.centres[1:])
    fitted = _linear(scaled_beta, cols)
    leverage = None
    for i, ci in enumerate(cols):
        row = _linear(fit.gram_inv[i], cols)
        term = ci * row
        leverage = term if leverage is None else leverage + term
    leverage = F.when(leverage > 1 - ROUNDING, 1.0).otherwise(F.greatest(leverage, F.lit(0.0)))
    sigma = fit.sigma
    out = df.withColumns({"residual": y - fitted, "leverage": leverage})
    if sigma is None or sigma == 0:
        return out.withColumn("standardised", F.lit(None).cast("double"))
    scale = F.lit(sigma) * F.sqrt(F.lit(1.0) - F.col("leverage"))
    return out.withColumn("standardised", F.when(F.col("leverage") < 1, F.col("residual") / scale))


# ---------------------------------------------------------------- pipe growth


def pipe_model_rows(panel: DataFrame) -> DataFrame:
    """Panel rows eligible for the pipe growth model, with growth and minimum length."""
    grown = add_growth(panel).withColumn(
        "log_pipe_spend", ln_positive(F.col("total_pipe_valueinUSD") + F.lit(0.0001))
    )
    return grown.where(
        (F.col("count_pipe") >= 2)
        & F.col("growth").isNotNull()
        & F.col("total_pipe_valueinUSD").isNotNull()
        & F.col("pipelength_min").isNotNull()
        & F.col("log_pipe_spend").isNotNull()
    )


def _pipe_terms() -> dict[str, Column]:
    return {
        "intercept": F.lit(1.0),
        "log_pipe_spend": F.col("log_pipe_spend"),
        "pipelength_min": F.col("pipelength_min").cast("double"),
    }


def fit_pipe_growth(rows: DataFrame) -> OlsFit | None:
    """Least squares of growth on log pipe spend and minimum length (None if not fitted)."""
    return fit_ols(rows, _pipe_terms(), F.col("growth"))


def pipe_growth_scores(rows: DataFrame, fit: OlsFit | None) -> DataFrame:
    """Residual, leverage, standardised residual and ``pipe_int`` per fitted row.

    ``pipe_int`` rescales the standardised residuals of the fitted rows to
    0..100; low means less pipe than the spending predicts.
    """
    schema_cols = [*PANEL_KEYS, "growth", "residual", "leverage", "standardised", "pipe_int"]
    if fit is None:
        return rows.where(F.lit(False)).select(
            *PANEL_KEYS, *[F.lit(None).cast("double").alias(c) for c in schema_cols[3:]]
        )
    diag = ols_diagnostics(rows, fit, _pipe_terms(), F.col("growth"))
    bounds = diag.select(F.struct(F.min("standardised").alias("lo"), F.max("standardised").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    scaled = diag.withColumn(
        "pipe_int",
        F.when(hi - lo > ROUNDING * F.greatest(F.abs(hi), F.abs(lo)), F.lit(100.0) * (F.col("standardised") - lo) / (hi - lo)),
    )
    return scaled.select(*schema_cols)


def pipe_model_table(spark: SparkSession, fit: OlsFit | None) -> DataFrame:
    """One row per kept term: estimate and the number of fitted rows."""
    schema = T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
         T.StructField("n_obs", T.LongType())]
    )
    rows = [] if fit is None else [(t, float(b), fit.n_obs) for t, b in zip(fit.terms, fit.beta, strict=True)]
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- flag validation

FLAG_MODELS = {
    "m_all": ("corr_proc", "corr_submp", "corr_decp"),
    "m_proc": ("corr_proc",),
    "m_submp": ("corr_submp",),
    "m_decp": ("corr_decp",),
    "m_controls": (),
}


def validation_frame(scored: DataFrame, *keep: str) -> DataFrame:
    """Model rows: known year, positive price; label 1 for single or unknown bidding.

    ``keep`` names further columns to carry along.
    """
    return scored.where(F.col("tender_year").isNotNull() & (F.col("tender_finalprice") > 0)).select(
        F.when(F.col("singleb").isin(100, 99), F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
        F.ln(F.col("tender_finalprice")).alias("log_price"),
        F.col("tender_year").alias("year"),
        "corr_proc",
        "corr_submp",
        "corr_decp",
        *keep,
    )


def observed_levels(frame: DataFrame, factors: list[str]) -> dict[str, list]:
    """Sorted observed levels of each factor, in one small aggregate."""
    row = frame.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in factors]).collect()[0]
    return {c: list(row[c]) for c in factors}


def dummy_columns(levels: dict[str, list]) -> dict[str, Column]:
    """0/1 columns for every level but the lowest; a one-level factor adds none."""
    out: dict[str, Column] = {}
    for factor, lv in levels.items():
        for level in lv[1:]:
            out[f"{factor}_{level}"] = (F.col(factor) == F.lit(level)).cast("double")
    return out


@dataclass(frozen=True)
class LogitFit:
    model: str
    terms: tuple[str, ...]
    estimates: tuple[float, ...]
    std_errors: tuple[float, ...]
    p_values: tuple[float, ...]
    n_obs: int
    log_likelihood: float
    aic: float
    converged: bool = True


def fit_logit(frame: DataFrame, name: str, feature_names: list[str]) -> LogitFit:
    """Binomial logit by maximum likelihood (IRLS) with an intercept.

    Standard errors come from the inverse Fisher information and p-values from
    the normal Wald statistic.  The log-likelihood of 0/1 labels is minus half
    the deviance.
    """
    assembled = VectorAssembler(inputCols=feature_names, outputCol="features").transform(frame)
    glr = GeneralizedLinearRegression(
        family="binomial", link="logit", maxIter=50, tol=1e-10, regParam=0.0, fitIntercept=True
    )
    model = glr.fit(assembled)
    summary = model.summary
    terms = (*feature_names, "intercept")
    estimates = (*[float(x) for x in model.coefficients], float(model.intercept))
    log_lik = -summary.deviance / 2.0
    k = len(terms)
    return LogitFit(
        name,
        terms,
        estimates,
        tuple(float(x) for x in summary.coefficientStandardErrors),
        tuple(float(x) for x in summary.pValues),
        int(summary.numInstances),
        log_lik,
        2 * k - 2 * log_lik,
    )


def stars(p: float) -> str:
    """Significance marks: *** below 0.01, ** below 0.05, * below 0.1."""
    if p < 0.01:
        return "***"
    if p < 0.05:
        return "**"
    if p < 0.1:
        return "*"
    return ""


# Fitted probabilities are kept within [MU_EPSILON, 1 - MU_EPSILON].
MU_EPSILON = 1e-16


def _double_sql(x: float) -> str:
    """An exact Spark SQL double literal (shortest round-trip form)."""
    return f"CAST({float(x)!r} AS DOUBLE)"


def _factor_effect(factor: str, coefs: dict) -> Column:
    """``coefs[level]`` for the row's level of ``factor``; the baseline level adds 0."""
    if not coefs:
        return F.lit(0.0)
    branches = " ".join(f"WHEN {int(level)} THEN {_double_sql(b)}" for level, b in coefs.items())
    return F.expr(f"CASE `{factor}` {branches} ELSE CAST(0 AS DOUBLE) END")


@dataclass
class _CellModel:
    """State of one logit fitted by :func:`fit_factor_logits`."""

    name: str
    factors: tuple[str, ...]
    dummies: list[tuple[str, object]]  # (factor, level) of each dummy term, in term order
    beta: np.ndarray
    order: list[int]  # internal index of each term, in the order they are reported
    converged: bool = False
    hessian: np.ndarray | None = None
    log_likelihood: float = float("nan")

    def linear_predictor(self, covariate: str) -> Column:
        by_factor: dict[str, dict] = {}
        for (factor, level), b in zip(self.dummies, self.beta[: len(self.dummies)], strict=True):
            by_factor.setdefault(factor, {})[level] = b
        eta = F.lit(float(self.beta[-1])) + F.lit(float(self.beta[-2])) * F.col(covariate)
        for factor in self.factors:
            eta = eta + _factor_effect(factor, by_factor.get(factor, {}))
        return eta


def fit_factor_logits(
    frame: DataFrame,
    models: dict[str, tuple[str, ...]],
    controls: tuple[str, ...] = ("year",),
    covariate: str = "log_price",
    label: str = "label",
    tol: float = 1e-10,
    max_iter: int = 50,
) -> list[LogitFit]:
    """Maximum-likelihood logits whose regressors are factors plus one covariate.

    Each model regresses ``label`` (0/1) on dummies of its own factors and of
    ``controls`` (every observed level but the lowest; a one-level factor adds
    none), the numeric ``covariate`` and an intercept.  Terms come in the order
    model factors, covariate, control dummies, intercept.

    A term that earlier ones explain, such as a level found on the same rows as
    another flag's, is left out, and the intercept comes first in that order.

    Newton's method (the same iteration as IRLS) for every model at once: a
    row's contribution to ``X'WX`` and ``X'(y - mu)`` depends on its factor
    levels only through the dummy vector, so per cell of levels the sums of
    ``w``, ``w x``, ``w x^2``, ``y - mu`` and ``(y - mu) x`` over the covariate
    ``x`` give the exact matrices.  Each iteration is one grouped aggregate,
    combined map-side, that returns one row per cell found in the data for all
    unconverged models; a model stops when no coefficient moves by ``tol`` or
    more.  A model still moving after ``max_iter`` steps (a level that separates
    the labels) is returned as it stands, with ``converged`` False.
    Standard errors come from the inverse Fisher information, p-values from
    the normal Wald statistic.  Rows with a NULL label, covariate or factor
    are left out.
    """
    used = sorted({f for fl in models.values() for f in fl} | set(controls))
    complete = F.col(label).isNotNull() & F.col(covariate).isNotNull()
    for f in used:
        complete = complete & F.col(f).isNotNull()
    frame = frame.where(complete)
    levels = observed_levels(frame, used)
    states = []
    for name, flags_in in models.items():
        factors = (*flags_in, *controls)
        flag_dummies = [(f, lv) for f in flags_in for lv in levels[f][1:]]
        control_dummies = [(f, lv) for f in controls for lv in levels[f][1:]]
        dummies = flag_dummies + control_dummies
        k = len(dummies)
        order = [*range(len(flag_dummies)), k, *range(len(flag_dummies), k), k + 1]
        states.append(_CellModel(name, factors, dummies, np.zeros(k + 2), order))

    y, x = F.col(label), F.col(covariate)
    n_obs = 0
    for _ in range(max_iter):
        active = [st for st in states if not st.converged]
        if not active:
            break
        aggs = [F.count(F.lit(1)).alias("n")]
        for i, st in enumerate(active):
            eta = st.linear_predictor(covariate)
            # Kept off 0 and 1 so that weights stay positive when a level separates the labels.
            mu = F.least(F.greatest(F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)), F.lit(MU_EPSILON)), F.lit(1.0 - MU_EPSILON))
            w = mu * (F.lit(1.0) - mu)
            r = y - mu
            # log(1 + e^eta) without overflow for large eta.
            softplus = F.when(eta > 30, eta).otherwise(F.log1p(F.exp(eta)))
            aggs += [
                F.sum(w).alias(f"w{i}"), F.sum(w * x).alias(f"wx{i}"), F.sum(w * x * x).alias(f"wxx{i}"),
                F.sum(r).alias(f"r{i}"), F.sum(r * x).alias(f"rx{i}"), F.sum(y * eta - softplus).alias(f"ll{i}"),
            ]
        cells = frame.groupBy(*used).agg(*aggs).collect()
        n_obs = sum(int(c["n"]) for c in cells)
        for i, st in enumerate(active):
            k = len(st.dummies)
            sw, swx, swxx, sr, srx = (np.array([c[f"{name}{i}"] for c in cells]) for name in ("w", "wx", "wxx", "r", "rx"))
            # One row per cell: its dummies, no covariate, the intercept.
            design = np.array([[*[float(c[f] == lv) for f, lv in st.dummies], 0.0, 1.0] for c in cells]).reshape(-1, k + 2)
            hess = design.T @ (design * sw[:, None])
            hess[k] = hess[:, k] = design.T @ swx
            hess[k, k] = swxx.sum()
            grad = design.T @ sr
            grad[k] = srx.sum()
            if st.hessian is None:
                # All weights are equal in the first step, so this is a multiple of X'X.
                ordered = [k + 1, *st.order[:-1]]
                kept = {ordered[j] for j in independent_columns(hess[np.ix_(ordered, ordered)])}
                st.order = [j for j in st.order if j in kept]
            st.hessian = hess[np.ix_(st.order, st.order)]
            step = np.linalg.solve(st.hessian, grad[st.order])
            st.beta[st.order] += step
            st.log_likelihood = sum(c[f"ll{i}"] for c in cells)
            st.converged = bool(np.max(np.abs(step), initial=0.0) < tol)

    fits = []
    for st in states:
        names = [f"{f}_{lv}" for f, lv in st.dummies] + [covariate, "intercept"]
        se = np.sqrt(np.diag(np.linalg.inv(st.hessian)))
        est = [float(st.beta[j]) for j in st.order]
        errs = [float(e) for e in se]
        pvals = [math.erfc(abs(b / s) / math.sqrt(2.0)) if s > 0 else float("nan") for b, s in zip(est, errs)]
        fits.append(
            LogitFit(st.name, tuple(names[j] for j in st.order), tuple(est), tuple(errs), tuple(pvals), n_obs,
                     st.log_likelihood, 2 * len(est) - 2 * st.log_likelihood, st.converged)
        )
    return fits


def validate_flags(frame: DataFrame) -> list[LogitFit]:
    """Fit each flag model with log price and year dummies as controls, all models in one pass per step.

    Models that did not converge are named in a warning.
    """
    design = frame.select("label", "log_price", "year", "corr_proc", "corr_submp", "corr_decp").persist()
    try:
        fits = fit_factor_logits(design, FLAG_MODELS)
    finally:
        design.unpersist()
    if moving := [fit.model for fit in fits if not fit.converged]:
        logger.warning("estimates of %s did not converge: some flag level decides the label", ", ".join(moving))
    return fits


def attach_pipe_int(panel: DataFrame, scores: DataFrame) -> DataFrame:
    """Write ``pipe_int`` back onto the panel by (country, area, year); unfitted rows stay NULL."""
    keys = list(PANEL_KEYS)
    base = panel.drop("pipe_int") if "pipe_int" in panel.columns else panel
    cond = [base[k].eqNullSafe(scores[k]) for k in keys]
    joined = base.join(scores.select(*keys, "pipe_int"), cond, "left")
    return joined.select(*[base[c] for c in base.columns], scores["pipe_int"])
