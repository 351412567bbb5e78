"""The area-year panel: sector contracts rolled up and enriched with lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrotrust.functions.arith import safe_div

PANEL_KEYS = ("country", "settlement_name", "year")
AREA_KEYS = ("country", "settlement_name")

# Class flag column and the suffix its panel columns carry.
CLASSES = (
    ("inv_contract", "inv", "inv", "inv"),
    ("op_contract", "op", "op", "op"),
    ("pipe_contract", "pipe", "pipe", "pipe"),
    ("inter_contract", "int", "inter", "int"),
)

PANEL_COLUMNS = (
    "country", "settlement_name", "year",
    "count_total", "count_inv", "count_op", "count_pipe", "count_int",
    "avg_int_all", "avg_int_inv", "avg_int_op", "avg_int_pipe", "avg_int_inter",
    "contract_value_total", "contract_value_inv", "contract_value_op", "contract_value_pipe", "contract_value_int",
    "pipelength", "bf_wb_ppp", "total_pipe_valueinUSD",
    "contract_value_total_IUSD", "contract_value_inv_total_IUSD", "contract_value_op_total_IUSD",
    "contract_value_int_total_IUSD",
    "n", "bribes", "cui_bribery", "cui_survey_int",
)


def panel_aggregates(sector: DataFrame, keys=PANEL_KEYS) -> DataFrame:
    """Counts, mean integrity and values per key, overall and per class, in one pass.

    A class with no contracts has NULL count, mean and value; a class whose
    prices are all NULL sums to 0.  NULL keys form groups of their own.  All
    aggregates are fused into a single ``groupBy`` with map-side combining, so
    a city holding a tenth of all rows shuffles one partial row per task.
    """
    price = F.coalesce(F.col("tender_finalprice"), F.lit(0.0))
    aggs = [
        F.count(F.lit(1)).alias("count_total"),
    ]
    for flag, count_sfx, _, _ in CLASSES:
        aggs.append(F.sum(F.when(F.col(flag) == 1, F.lit(1).cast("long"))).alias(f"count_{count_sfx}"))
    aggs.append(F.avg("cri_integrity").alias("avg_int_all"))
    for flag, _, avg_sfx, _ in CLASSES:
        aggs.append(F.avg(F.when(F.col(flag) == 1, F.col("cri_integrity"))).alias(f"avg_int_{avg_sfx}"))
    aggs.append(F.sum(price).alias("contract_value_total"))
    for flag, _, _, val_sfx in CLASSES:
        aggs.append(F.sum(F.when(F.col(flag) == 1, price)).alias(f"contract_value_{val_sfx}"))
    return sector.groupBy(*keys).agg(*aggs)


def attach_lookups(panel: DataFrame, pipe_lengths: DataFrame, surveys: DataFrame, ppp: DataFrame) -> DataFrame:
    """Left-join validated pipe lengths and survey scores on (area, year) and PPP on country.

    Lookups hold one row per key (validated beforehand), so joins never add
    rows.  Pipe and survey tables grow with the number of areas and are joined
    by shuffle unless AQE measures them small enough to broadcast; the PPP table
    has at most one row per country and is always broadcast.
    """
    on_area_year = ["settlement_name", "year"]
    enriched = (
        panel.join(pipe_lengths.select(*on_area_year, "pipelength"), on_area_year, "left")
        .join(surveys.select(*on_area_year, "n", "bribes", "cui_bribery", "cui_survey_int"), on_area_year, "left")
        .join(F.broadcast(ppp.select("country", "bf_wb_ppp")), "country", "left")
    )
    ppp_col = F.col("bf_wb_ppp")
    return enriched.withColumns(
        {
            "total_pipe_valueinUSD": safe_div(F.col("contract_value_pipe"), ppp_col),
            "contract_value_total_IUSD": safe_div(F.col("contract_value_total"), ppp_col),
            "contract_value_inv_total_IUSD": safe_div(F.col("contract_value_inv"), ppp_col),
            "contract_value_op_total_IUSD": safe_div(F.col("contract_value_op"), ppp_col),
            "contract_value_int_total_IUSD": safe_div(F.col("contract_value_int"), ppp_col),
        }
    ).select(*PANEL_COLUMNS)
