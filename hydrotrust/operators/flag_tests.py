"""Likelihood-ratio tests of the red flags against single bidding, one per group of contracts.

All groups and models are fitted at once by Newton's method.  A row's linear
predictor is an offset, set by its cell (group, year and flag levels), plus a
slope of the group times the log price.  Each step joins the cells' current
offsets to the rows and returns a few sums per cell, combined map-side; cells
are as many as there are combinations of levels, whatever the number of rows.

Where some level decides the label, coefficients grow without bound and the
likelihood nears a limit.  Rows of such a level fit perfectly in that limit and
add nothing to the log-likelihood, so they are set aside before the fit, and
again as long as that leaves another such level.  Separation that involves the
price ends when the likelihood no longer moves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A fit ends when a step raises its log-likelihood by less than this.
LIKELIHOOD_TOLERANCE = 1e-7
MAX_STEPS = 200
# Squared share of a regressor that others must leave unexplained for it to count.
INDEPENDENT = 1e-9

TESTS_DDL = ("country string, model string, n_obs bigint, log_likelihood double, controls_log_likelihood double, "
             "df int, lr_statistic double, p_value double")


def chi_squared_tail(x: float, df: int) -> float | None:
    """Chance that a chi-squared variable with ``df`` degrees of freedom exceeds ``x``; None without any."""
    if df <= 0:
        return None
    half = max(x, 0.0) / 2
    # Tail of 1 or 2 degrees, then two more per term.
    odd = df % 2
    tail = math.erfc(math.sqrt(half)) if odd else math.exp(-half)
    for k in range(1, (df - 1) // 2 + 1):
        power = k - 0.5 if odd else float(k)
        if half > 0:
            tail += math.exp(power * math.log(half) - half - math.lgamma(power + 1))
    return min(tail, 1.0)


@dataclass
class _Fit:
    """One model of one group: its cells, design columns and current coefficients."""

    group: object
    model: str
    cells: np.ndarray  # ids of the cells that take part
    design: np.ndarray  # one row per cell: intercept and dummies
    rank: int = 0
    priced: bool = True  # whether the log price adds to the design
    beta: np.ndarray = field(default_factory=lambda: np.zeros(0))
    slope: float = 0.0
    step: tuple[np.ndarray, float] = (np.zeros(0), 0.0)
    log_likelihood: float = -math.inf
    done: bool = False


def _dummies(cells: pd.DataFrame, factors: Sequence[str]) -> np.ndarray:
    """Intercept and a column per level but the lowest; of columns that others explain, the first stays."""
    columns = [np.ones(len(cells))]
    for factor in factors:
        levels = cells[factor].to_numpy()
        columns += [(levels == level).astype(float) for level in np.unique(levels)[1:]]
    design, kept = np.column_stack(columns), []
    basis = np.zeros((len(cells), 0))
    for j in range(design.shape[1]):
        column = design[:, j]
        rest = column - basis @ (basis.T @ column)
        rest -= basis @ (basis.T @ rest)
        if rest @ rest > INDEPENDENT * max(column @ column, 1e-300):
            kept.append(j)
            basis = np.column_stack([basis, rest / np.linalg.norm(rest)])
    return design[:, kept]


def _price_adds(design: np.ndarray, cells: pd.DataFrame) -> bool:
    """Whether the log price differs between rows that the dummies treat alike."""
    within = cells["sxx"].sum() - (cells["sx"] ** 2 / cells["n"]).sum()
    weight = np.sqrt(cells["n"].to_numpy())
    mean = (cells["sx"] / cells["n"]).to_numpy() * weight
    explained, *_ = np.linalg.lstsq(design * weight[:, None], mean, rcond=None)
    between = mean - (design * weight[:, None]) @ explained
    return bool(within + between @ between > INDEPENDENT * max(cells["sxx"].sum(), 1e-300))


def _mixed(cells: pd.DataFrame, factors: Sequence[str]) -> pd.DataFrame:
    """Cells without any level that decides the label."""
    everywhere = np.zeros(len(cells), int)
    while len(cells):
        decided = np.zeros(len(cells), bool)
        for level in [everywhere[: len(cells)], *[cells[f].to_numpy() for f in factors]]:
            totals = cells.groupby(level)[["n", "y"]].transform("sum")
            decided |= ((totals["y"] == 0) | (totals["y"] == totals["n"])).to_numpy()
        if not decided.any():
            break
        cells = cells[~decided]
    return cells


def _maximise(frame: DataFrame, fits: list[_Fit], cells: pd.DataFrame, factors: list[str], covariate: str, label: str) -> None:
    """Newton steps for all fits until none gains likelihood; a step that loses some is halved."""
    spark, models = frame.sparkSession, sorted({fit.model for fit in fits})
    x, y = F.col(covariate) - F.col("centre"), F.col(label)
    for _ in range(MAX_STEPS):
        active = [fit for fit in fits if not fit.done]
        if not active:
            return
        used = [i for i, m in enumerate(models) if any(fit.model == m for fit in active)]
        current = cells[[*factors, "centre"]].copy()
        current["cell"] = np.arange(len(cells))
        for i in used:
            current[[f"offset{i}", f"slope{i}"]] = np.nan
        for fit in active:
            i = models.index(fit.model)
            current.loc[fit.cells, f"offset{i}"] = fit.design @ fit.beta
            current.loc[fit.cells, f"slope{i}"] = fit.slope
        sums = _step_sums(frame.join(spark.createDataFrame(current), factors), used, x, y)
        for fit in active:
            _advance(fit, sums.loc[fit.cells], models.index(fit.model))
    raise RuntimeError(f"no maximum after {MAX_STEPS} steps: {[(f.group, f.model) for f in fits if not f.done]}")


def _step_sums(rows: DataFrame, used: list[int], x: Column, y: Column) -> pd.DataFrame:
    """Per cell and model the sums that a Newton step needs; a model leaves out cells without an offset."""
    for i in used:
        eta = F.col(f"offset{i}") + F.col(f"slope{i}") * x
        rows = rows.withColumn(f"eta{i}", F.when(~F.isnan(f"offset{i}"), eta))
    rows = rows.withColumns({f"t{i}": F.exp(-F.abs(f"eta{i}")) for i in used})
    sums = []
    for i in used:
        eta, t = F.col(f"eta{i}"), F.col(f"t{i}")
        weight = t / ((1 + t) * (1 + t))
        residual = y - F.when(eta >= 0, 1 / (1 + t)).otherwise(t / (1 + t))
        gain = y * eta - F.greatest(eta, F.lit(0.0)) - F.log1p(t)
        for name, value in (("w", weight), ("wx", weight * x), ("wxx", weight * x * x), ("r", residual),
                            ("rx", residual * x), ("ll", gain)):
            sums.append(F.sum(value).alias(f"{name}{i}"))
    table = rows.groupBy("cell").agg(*sums)
    return pd.DataFrame(table.collect(), columns=table.columns).set_index("cell").astype(float)


def _advance(fit: _Fit, sums: pd.DataFrame, i: int) -> None:
    """Accept the coefficients just measured and take the next step, or halve the last one."""
    reached = float(sums[f"ll{i}"].sum())
    if reached < fit.log_likelihood - LIKELIHOOD_TOLERANCE:
        fit.step = (fit.step[0] / 2, fit.step[1] / 2)
        fit.beta, fit.slope = fit.beta - fit.step[0], fit.slope - fit.step[1]
        return
    fit.done = reached - fit.log_likelihood < LIKELIHOOD_TOLERANCE
    fit.log_likelihood = max(fit.log_likelihood, reached)
    weight, weighted, squares, rest, rest_x = (sums[f"{name}{i}"].to_numpy() for name in ("w", "wx", "wxx", "r", "rx"))
    hessian = fit.design.T @ (fit.design * weight[:, None])
    gradient = fit.design.T @ rest
    if fit.priced:
        cross = fit.design.T @ weighted
        hessian = np.block([[hessian, cross[:, None]], [cross[None, :], np.array([[squares.sum()]])]])
        gradient = np.append(gradient, rest_x.sum())
    # Scaled to a unit diagonal, so that weights near zero don't hide a direction that still grows.
    scale = 1 / np.sqrt(np.maximum(np.diag(hessian), 1e-300))
    step = scale * np.linalg.lstsq(hessian * np.outer(scale, scale), gradient * scale, rcond=1e-12)[0]
    fit.step = (step[:-1], float(step[-1])) if fit.priced else (step, 0.0)
    fit.beta, fit.slope = fit.beta + fit.step[0], fit.slope + fit.step[1]


def flag_tests(
    frame: DataFrame, models: dict[str, tuple[str, ...]], group: str = "country", control: str = "year",
    covariate: str = "log_price", label: str = "label",
) -> list[tuple]:
    """Test each model of ``models`` (flag columns by name) against the controls, per value of ``group``.

    ``frame`` has a 0/1 ``label``, the numeric ``covariate``, integer flags and
    ``control`` levels without NULLs; it is scanned once per step, so pass a
    written table.  Returns rows as :data:`TESTS_DDL` names them.
    """
    flags = sorted({f for used in models.values() for f in used})
    factors = [group, control, *flags]
    x, y = F.col(covariate), F.col(label)
    cells = pd.DataFrame(
        frame.groupBy(*factors).agg(F.count(F.lit(1)), F.sum(y), F.sum(x), F.sum(x * x)).collect(),
        columns=[*factors, "n", "y", "sx", "sxx"],
    )
    if cells.empty:
        return []
    # Prices are measured from their group's mean, which no fit depends on.
    totals = cells.groupby(group)[["n", "sx"]].transform("sum")
    cells["centre"] = totals["sx"] / totals["n"]
    cells["sxx"] += cells["n"] * cells["centre"] ** 2 - 2 * cells["centre"] * cells["sx"]
    cells["sx"] -= cells["n"] * cells["centre"]

    fits = []
    for value, own in cells.groupby(group, sort=True):
        for model, used in {"": (), **models}.items():
            full = _dummies(own, [control, *used])
            fit = _Fit(value, model, np.zeros(0, int), np.zeros((0, 0)), full.shape[1] + _price_adds(full, own))
            mixed = _mixed(own, [control, *used])
            if len(mixed):
                fit.cells, fit.design = mixed.index.to_numpy(), _dummies(mixed, [control, *used])
                fit.priced, fit.beta = _price_adds(fit.design, mixed), np.zeros(fit.design.shape[1])
            else:
                fit.log_likelihood, fit.done = 0.0, True
            fits.append(fit)
    _maximise(frame, fits, cells, factors, covariate, label)

    n_obs = cells.groupby(group)["n"].sum()
    results = []
    for value in n_obs.index:
        own = {fit.model: fit for fit in fits if fit.group == value}
        controls = own.pop("")
        # A model that contains another one fits at least as well; the rest is rounding.
        reached = {}
        for model in own:
            within = [o.log_likelihood for other, o in own.items() if set(models[other]) <= set(models[model])]
            reached[model] = max(controls.log_likelihood, *within)
        for model, fit in own.items():
            df = fit.rank - controls.rank
            statistic = 2 * (reached[model] - controls.log_likelihood) if df else 0.0
            results.append((value, model, int(n_obs[value]), reached[model], controls.log_likelihood, df, statistic,
                            chi_squared_tail(statistic, df)))
    return results
