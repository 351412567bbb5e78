"""Logit and least-squares fits against closed forms and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrotrust.operators import models as m


def test_logit_closed_form(spark):
    rows = [(1.0 if i < 10 else 0.0, 0) for i in range(40)] + [(1.0 if i < 24 else 0.0, 100) for i in range(40)]
    frame = spark.createDataFrame(rows, "label double, corr_proc int")
    design = frame.select("label", (F.col("corr_proc") == 100).cast("double").alias("corr_proc_100"))
    fit = m.fit_logit(design, "m", ["corr_proc_100"])
    est = dict(zip(fit.terms, fit.estimates, strict=True))
    se = dict(zip(fit.terms, fit.std_errors, strict=True))
    assert math.isclose(est["intercept"], -1.098612, abs_tol=1e-6)
    assert math.isclose(se["intercept"], 0.365148, abs_tol=1e-6)
    assert math.isclose(est["corr_proc_100"], 1.504077, abs_tol=1e-6)
    assert math.isclose(se["corr_proc_100"], 0.487340, abs_tol=1e-6)
    assert math.isclose(fit.log_likelihood, -49.413872, abs_tol=1e-6)
    assert math.isclose(fit.aic, 102.827745, abs_tol=1e-6)
    assert fit.n_obs == 80
    assert m.stars(0.009) == "***" and m.stars(0.04) == "**" and m.stars(0.09) == "*" and m.stars(0.2) == ""


PIPE = [  # growth, spend, minimum length
    (10.0, 100.0, 500.0),
    (25.0, 400.0, 500.0),
    (12.0, 150.0, 500.0),
    (30.0, 900.0, 800.0),
    (8.0, 50.0, 800.0),
    (22.0, 300.0, 800.0),
]


def pipe_rows(spark):
    rows = [("X", f"A{i}", 2020, g, s, mn) for i, (g, s, mn) in enumerate(PIPE)]
    df = spark.createDataFrame(rows, "country string, settlement_name string, year int, growth double, "
                                     "total_pipe_valueinUSD double, pipelength_min double")
    return df.withColumn("log_pipe_spend", F.ln(F.col("total_pipe_valueinUSD") + F.lit(0.0001)))


def test_pipe_growth_fit_matches_numpy(spark):
    fit = m.fit_pipe_growth(pipe_rows(spark))
    assert fit.terms == ("intercept", "log_pipe_spend", "pipelength_min")
    assert np.allclose(fit.beta, [-31.15055152, 8.33244354, 0.00693663], atol=1e-6)
    scores = {r.settlement_name: r for r in m.pipe_growth_scores(pipe_rows(spark), fit).collect()}
    expected = [
        (-0.690091, 0.400978, -0.404934, 26.393330),
        (2.758695, 0.451398, 1.691506, 100.0),
        (-2.068604, 0.340309, -1.156660, 0.0),
        (-1.079322, 0.668608, -0.851489, 10.714634),
        (1.004521, 0.795250, 1.008198, 76.008855),
        (0.074801, 0.343457, 0.041925, 42.082686),
    ]
    for i, (e, h, r, p) in enumerate(expected):
        got = scores[f"A{i}"]
        assert math.isclose(got.residual, e, abs_tol=1e-5)
        assert math.isclose(got.leverage, h, abs_tol=1e-5)
        assert math.isclose(got.standardised, r, abs_tol=1e-5)
        assert math.isclose(got.pipe_int, p, abs_tol=1e-5)


def test_constant_regressor_is_dropped(spark):
    df = pipe_rows(spark).withColumn("pipelength_min", F.lit(500.0))
    fit = m.fit_pipe_growth(df)
    assert fit.terms == ("intercept", "log_pipe_spend")


def test_too_few_rows_are_not_fitted(spark):
    # Two rows share one minimum length, so two terms remain and two rows do not outnumber them.
    assert m.fit_pipe_growth(pipe_rows(spark).limit(2)) is None
    assert m.pipe_growth_scores(pipe_rows(spark), None).count() == 0


def test_pipe_int_joins_back_and_enters_the_index(spark):
    from hydrotrust.operators.index import yearly_index

    panel = spark.createDataFrame(
        [("X", "A", 2020, 60.0, 50.0, None, None), ("X", None, 2021, 40.0, 50.0, None, None)],
        "country string, settlement_name string, year int, avg_int_inv double, avg_int_op double, "
        "avg_int_inter double, cui_survey_int double",
    )
    scores = spark.createDataFrame([("X", None, 2021, 80.0)], "country string, settlement_name string, year int, pipe_int double")
    joined = m.attach_pipe_int(panel, scores)
    assert joined.count() == 2
    by_year = {r.year: r for r in yearly_index(joined).collect()}
    assert by_year[2020].pillar_inv == 60.0
    assert by_year[2021].pillar_inv == 60.0


def _flag_frame(spark):
    """Rows built for the test: two flags, a one-level factor, years and log prices, plus incomplete rows."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        year = 2015 + int(rng.integers(0, 4))
        proc = [0, 50, 99, 100][int(rng.integers(0, 4))]
        submp = [0, 50, 100][int(rng.integers(0, 3))]
        log_price = float(rng.normal(10.0, 2.0))
        eta = -0.5 + 0.01 * proc - 0.004 * submp + 0.08 * (log_price - 10.0) + 0.2 * (year - 2015)
        label = 1.0 if rng.random() < 1.0 / (1.0 + math.exp(-eta)) else 0.0
        rows.append((label, log_price, year, proc, submp, 0))
    rows += [(1.0, None, 2016, 0, 0, 0), (0.0, 9.0, None, 50, 0, 0), (1.0, 11.0, 2017, None, 50, 0)]
    return spark.createDataFrame(rows, "label double, log_price double, year int, corr_proc int, corr_submp int, corr_decp int")


def test_joint_factor_logits_equal_one_fit_per_model(spark):
    frame = _flag_frame(spark)
    models = {"m_all": ("corr_proc", "corr_submp", "corr_decp"), "m_proc": ("corr_proc",), "m_decp": ("corr_decp",)}
    fits = m.fit_factor_logits(frame, models)
    complete = frame.dropna()
    levels = m.observed_levels(complete, ["year", "corr_proc", "corr_submp", "corr_decp"])
    assert levels["corr_decp"] == [0]
    years = m.dummy_columns({"year": levels["year"]})
    flag_dummies = {f: m.dummy_columns({f: levels[f]}) for f in ("corr_proc", "corr_submp", "corr_decp")}
    columns = {"log_price": F.col("log_price"), **years}
    for d in flag_dummies.values():
        columns.update(d)
    design = complete.select("label", *[c.alias(n) for n, c in columns.items()])
    for fit, (name, flags_in) in zip(fits, models.items(), strict=True):
        features = [n for f in flags_in for n in flag_dummies[f]] + ["log_price", *years]
        ref = m.fit_logit(design, name, features)
        assert fit.model == name and fit.terms == ref.terms
        assert fit.n_obs == ref.n_obs == 600
        assert np.allclose(fit.estimates, ref.estimates, rtol=1e-7, atol=1e-9)
        assert np.allclose(fit.std_errors, ref.std_errors, rtol=1e-7, atol=1e-9)
        assert np.allclose(fit.p_values, ref.p_values, rtol=1e-6, atol=1e-9)
        assert math.isclose(fit.log_likelihood, ref.log_likelihood, rel_tol=1e-9)
        assert math.isclose(fit.aic, ref.aic, rel_tol=1e-9)
    assert fits[2].terms == ("log_price", "year_2016", "year_2017", "year_2018", "intercept")


def test_joint_factor_logits_leave_out_terms_that_others_explain(spark):
    # A constant covariate, and a second flag that is unknown on the same rows as the first.
    rows = [(1.0 if i < 10 else 0.0, 3.0, 0, 0) for i in range(40)] + [(1.0 if i < 24 else 0.0, 3.0, 99, 99) for i in range(40)]
    frame = spark.createDataFrame(rows, "label double, log_price double, corr_submp int, corr_decp int")
    fit, none = m.fit_factor_logits(frame, {"m": ("corr_submp", "corr_decp"), "none": ()}, controls=())
    assert fit.terms == ("corr_submp_99", "intercept") and fit.converged
    assert np.allclose(fit.estimates, [math.log(24 / 16) - math.log(10 / 30), math.log(10 / 30)])
    expected = 10 * math.log(0.25) + 30 * math.log(0.75) + 24 * math.log(0.6) + 16 * math.log(0.4)
    assert math.isclose(fit.log_likelihood, expected) and math.isclose(fit.aic, 4 - 2 * expected)
    assert none.terms == ("intercept",) and np.allclose(none.estimates, [math.log(34 / 46)])


def test_joint_factor_logits_return_a_separated_model_unconverged(spark):
    # Level 100 always has label 1, so its coefficient grows without bound.
    rows = [(1.0 if i % 3 else 0.0, 9.0 + (i % 7) * 0.3, 0) for i in range(60)] + [(1.0, 9.5, 100)] * 20
    frame = spark.createDataFrame(rows, "label double, log_price double, corr_proc int")
    fit = m.fit_factor_logits(frame, {"m": ("corr_proc",)}, controls=(), max_iter=15)[0]
    est = dict(zip(fit.terms, fit.estimates, strict=True))
    assert not fit.converged
    assert est["corr_proc_100"] > 5
    assert fit.n_obs == 80 and fit.log_likelihood < 0


def _grown(spark, rows):
    df = spark.createDataFrame(
        [("X", f"A{i}", 2020, *r) for i, r in enumerate(rows)],
        "country string, settlement_name string, year int, growth double, total_pipe_valueinUSD double, pipelength_min double",
    )
    return df.withColumn("log_pipe_spend", F.ln(F.col("total_pipe_valueinUSD") + F.lit(0.0001)))


def test_constant_growth_has_no_pipe_score(spark):
    rows = _grown(spark, [(0.1, s, mn) for _, s, mn in PIPE])
    scores = m.pipe_growth_scores(rows, m.fit_pipe_growth(rows)).collect()
    assert len(scores) == len(PIPE)
    assert all(r.standardised is None and r.pipe_int is None for r in scores)


def test_row_that_fixes_a_coefficient_has_leverage_one(spark):
    # Only the last row has another minimum length, so its own coefficient fits it exactly.
    rows = _grown(spark, [(g, s, 500.0) for g, s, _ in PIPE] + [(17.0, 333.0, 911.7)])
    scores = {r.settlement_name: r for r in m.pipe_growth_scores(rows, m.fit_pipe_growth(rows)).collect()}
    last = scores.pop(f"A{len(PIPE)}")
    assert last.leverage == 1.0 and last.standardised is None and last.pipe_int is None
    assert min(r.pipe_int for r in scores.values()) == 0 and max(r.pipe_int for r in scores.values()) == pytest.approx(100)
