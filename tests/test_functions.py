"""Boundary cases of the scalar rules: flags, periods, folding and keyword matches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT
from hydrotrust.functions import flags
from hydrotrust.functions.arith import row_mean
from hydrotrust.functions.periods import advert_days, decision_days
from hydrotrust.functions.text import clean_string, fold_text, keyword_match


def one_col(spark, values, ddl, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_single_bid_flag(spark):
    assert one_col(spark, [0, 1, 2, None, -1, 300], "int", flags.single_bid_flag) == [100, 100, 0, 99, 100, 0]


def test_no_call_flag(spark):
    df = spark.createDataFrame([(None, True), (None, False), (None, None), (dt.datetime(2020, 1, 1), True)],
                               "d timestamp_ntz, a boolean")
    out = [r[0] for r in df.select(flags.no_call_flag(F.col("d"), F.col("a"))).collect()]
    assert out == [100, 0, 0, 0]


def test_procedure_flag_is_case_sensitive(spark):
    values = ["OPEN", "OTHER", "RESTRICTED", "open", None, "DPS_PURCHASE", "OUTRIGHT_AWARD"]
    assert one_col(spark, values, "string", flags.procedure_flag) == [0, 50, 100, 99, 99, 50, 99]


def test_advert_and_decision_bands(spark):
    deciles = list(range(1, 11)) + [None]
    assert one_col(spark, deciles, "int", flags.advert_flag) == [0, 50, 50, 50, 50, 50, 100, 100, 100, 100, 99]
    assert one_col(spark, deciles, "int", flags.decision_flag) == [50, 50, 50, 50, 100, 100, 100, 100, 0, 0, 99]


def _periods(spark, fn, offsets):
    base = dt.datetime(2020, 1, 1, 23, 0)
    rows = [(i, base, None if o is None else base + o) for i, o in enumerate(offsets)]
    df = spark.createDataFrame(rows, "i int, a timestamp_ntz, b timestamp_ntz").orderBy("i")
    return [r[0] for r in df.select(fn(F.col("a"), F.col("b"))).collect()]


def test_advert_days_clips_negative_to_zero_and_long_to_null(spark):
    d = dt.timedelta
    out = _periods(spark, advert_days, [d(days=-1), d(0), d(days=365), d(days=366), None, d(hours=2), d(days=365, hours=23)])
    assert out == [0, 0, 365, None, None, 0, 365]


def test_decision_days_outside_range_is_null(spark):
    d = dt.timedelta
    out = _periods(spark, decision_days, [d(0), d(days=1), d(days=365), d(days=366), d(hours=23), d(days=-3)])
    assert out == [None, 1, 365, None, None, None]


def test_risk_score_skips_unknown_flags(spark):
    df = spark.createDataFrame([(100, 50, 99, 99, 0), (99, 99, 99, 99, 99)], "a int, b int, c int, d int, e int")
    cri = row_mean([flags.sentinel_to_null(F.col(c)) for c in "abcde"])
    assert [r[0] for r in df.select(cri).collect()] == [50.0, None]


def test_fold_text(spark):
    # Made-up names exercising accents, ligatures and stroked letters.
    values = ["Séwer Co", "ÆRØ Œuvre", "Straße", "Łódź Đakovo", "étang", None, "  İzmir  "]
    out = one_col(spark, values, "string", fold_text)
    assert out == ["sewer co", "aero oeuvre", "strasse", "lodz dakovo", "etang", None, "  izmir  "]
    again = one_col(spark, out, "string", fold_text)
    assert again == out


def test_clean_string_trims_unicode_space(spark):
    values = ["  a b  ", " 　x\t", "   ", "", None]
    assert one_col(spark, values, "string", clean_string) == ["a b", "x", None, None, None]


@pytest.mark.parametrize(
    "name, expected",
    [("Séwer Co", 1), ("Pipit Ltd", 1), ("Housing Fund", 0), (None, 0), ("Housing Development Board", 1)],
)
def test_organisation_rule(spark, name, expected):
    def rule(c):
        return keyword_match(fold_text(c), DEFAULT.organisation_any, DEFAULT.organisation_all)

    assert one_col(spark, [name], "string", rule) == [expected]


def test_title_rule(spark):
    def rule(c):
        return keyword_match(fold_text(c), DEFAULT.title_any, DEFAULT.title_all)

    assert one_col(spark, ["drinking water supply", "piping", None, "SANITARY block"], "string", rule) == [1, 0, 0, 1]


def test_folding_treats_composed_and_decomposed_letters_alike(spark):
    texts = ["ǽ", "ǽ", "Ǿ", "ǿ", "I", "ı", "É", "é", "हिन्दी"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.f for r in df.select("i", fold_text(F.col("t")).alias("f")).orderBy("i").collect()]
    assert found == ["ae", "ae", "o", "o", "i", "i", "e", "e", "हिन्दी"]


def test_a_filter_folds_each_text_once(spark):
    rule = keyword_match(fold_text(F.col("t")), DEFAULT.organisation_any, DEFAULT.organisation_all)
    kept = spark.range(3).select(F.concat(F.lit("Wäter "), "id").alias("t")).withColumn("hit", rule).where("hit = 1")
    plan = kept.select("t")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert kept.count() == 3


def test_keywords_are_literal_and_groups_need_every_word(spark):
    def rule(c):
        return keyword_match(c, ["a.b", "(x"], [["one", "two"], []])

    assert one_col(spark, ["a.b", "acb", "z(x", "two\none", "one", None], "string", rule) == [1, 0, 1, 1, 0, 0]
    assert one_col(spark, ["a", None], "string", lambda c: keyword_match(c, [])) == [0, 0]
