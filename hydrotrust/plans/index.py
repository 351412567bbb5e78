"""Index jobs: the area and yearly index tables and the reports built on them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.operators import index as idx
from hydrotrust.operators.classify import select_areas, top_areas
from hydrotrust.operators.confidence import contract_kinds, index_intervals, panel_of_kinds
from hydrotrust.operators.lookups import pillar_weights as derive_weights
from hydrotrust.operators.lookups import survey_scores
from hydrotrust.operators.reports import (
    benchmark,
    pillar_rows,
    rank_areas,
    rounded_labels,
)
from hydrotrust.operators.robustness import index_scenarios, rank_changes
from hydrotrust.plans.common import build_panel, index_panel, output_folder, sector_table, validated_surveys
from hydrotrust.session import materialise
from hydrotrust.sources.csv import write_index_csv
from hydrotrust.sources.tables import Tables, read_lookup
from hydrotrust.plans.reference_sql import (
    CURRENT_CTE,
    LOOKUPS_CTE,
    SCORES_CTE,
    SECTOR_CTE,
    index_select,
    panel_cte,
    with_ctes,
)


def area_integrity_index(
    spark: SparkSession, data_dir: str, output: str | None = None, config: IndexConfig = DEFAULT
) -> DataFrame:
    """Integrity index and pillars per area over all years, written as CSV."""
    path = output_folder(spark, "area_integrity_index", output)
    table = materialise(idx.area_index(index_panel(spark, data_dir, config), config), "area_index")
    write_index_csv(table, path)
    return table


def yearly_integrity_index(
    spark: SparkSession, data_dir: str, output: str | None = None, config: IndexConfig = DEFAULT
) -> DataFrame:
    """Integrity index and pillars per area and year, written as CSV."""
    path = output_folder(spark, "yearly_integrity_index", output)
    table = materialise(idx.yearly_index(index_panel(spark, data_dir, config), config), "yearly_index")
    write_index_csv(table, path)
    return table


def top_areas_yearly_index(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Yearly index of the cities with the most sector contracts.

    Scores and deciles still come from all contracts; only the panel is
    restricted.  The top list holds at most ``top_k`` cities, so it is
    broadcast into a semi-join.
    """
    sector = materialise(sector_table(spark, data_dir, config), "sector_contracts")
    top = top_areas(sector, config.top_k, config.top_minimum).select("buyer_city")
    restricted = sector.join(F.broadcast(top), sector["buyer_city"].eqNullSafe(top["buyer_city"]), "left_semi")
    panel = build_panel(spark, data_dir, restricted, config)
    return idx.yearly_index(panel, config)


def _area_index(spark: SparkSession, data_dir: str, config: IndexConfig) -> DataFrame:
    return idx.area_index(index_panel(spark, data_dir, config), config)


def index_benchmark(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Mean of the area index and the number of areas behind it."""
    return benchmark(_area_index(spark, data_dir, config))


def area_index_ranking(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Areas ranked by descending integrity index."""
    return rank_areas(_area_index(spark, data_dir, config))


def pillar_breakdown(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Each area's pillars as rows beside its index and the benchmark, for charts."""
    area = _area_index(spark, data_dir, config)
    return pillar_rows(area, benchmark(area))


def index_trend(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Each area's yearly index next to the area-level benchmark, for trend charts."""
    panel = index_panel(spark, data_dir, config)
    yearly = idx.yearly_index(panel, config)
    bench = benchmark(idx.area_index(panel, config)).select("benchmark").scalar()
    return yearly.select("country", "settlement_name", "year", "integrity_index", bench.alias("benchmark"))


def area_index_confidence(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Each area's index with a 95% interval, to tell real differences from chance in few contracts.

    The interval is that of the index over redraws of the area's contracts
    within each year; surveys stay as they are.
    """
    surveys = survey_scores(validated_surveys(spark, data_dir)[0])
    sector = sector_table(spark, data_dir, config)
    if config.areas is not None:
        sector = select_areas(sector, config.areas)
    kinds = materialise(contract_kinds(sector, surveys), "contract_kinds")
    area = idx.area_index(panel_of_kinds(kinds), config).alias("area")
    bounds = index_intervals(kinds, config).alias("bounds")
    same = F.expr("area.country <=> bounds.country AND area.settlement_name <=> bounds.settlement_name")
    return area.join(bounds, same).select(
        "area.country", "area.settlement_name", "integrity_index", "n_contracts", "lower", "upper"
    )


def index_robustness(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Each area's index and rank without one red flag, without the survey and with equal pillar weights.

    Shows before a ranking is published how far it hangs on any one choice.
    """
    surveys = survey_scores(validated_surveys(spark, data_dir)[0])
    scenarios = materialise(index_scenarios(sector_table(spark, data_dir, config), surveys, config), "index_scenarios")
    return rank_changes(scenarios)


def named_area_report(
    spark: SparkSession, tables: Tables, areas: Sequence[str], output: str | None = None, config: IndexConfig = DEFAULT
) -> DataFrame:
    """The area and the yearly index of the named areas, weighted as the table ``indicator_weights`` says.

    All contracts are scored before the areas are selected, so an area's scores
    are those of a full run.  Both indices are written as CSV below ``output``,
    as ``area_index`` and ``yearly_index``, and returned together: ``scope`` is
    ``area``, without a year, or ``year``.
    """
    weights = derive_weights(read_lookup(spark, tables, "indicator_weights")).collect()[0]
    config = replace(config, areas=tuple(sorted(set(areas))), pillar_weights=tuple(weights))
    panel = index_panel(spark, tables, config)
    found = {
        "area": materialise(idx.area_index(panel, config), "area_index"),
        "year": materialise(idx.yearly_index(panel, config), "yearly_index"),
    }
    root = output_folder(spark, "named_area_report", output)
    write_index_csv(found["area"], f"{root}/area_index")
    write_index_csv(found["year"], f"{root}/yearly_index")
    rows = found["area"].withColumn("year", F.lit(None).cast("int")).withColumn("scope", F.lit("area"))
    return rows.unionByName(found["year"].withColumn("scope", F.lit("year"))).select(
        "scope", "country", "settlement_name", "year", "integrity_index", *idx.PILLARS
    )


def yearly_index_change(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Change of each area's index and pillars against its previous indexed year, for trend alerts."""
    return idx.index_changes(idx.yearly_index(index_panel(spark, data_dir, config), config))


def report_labels(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Rounded index and pillar figures and the benchmark caption of the charts."""
    area = _area_index(spark, data_dir, config)
    return rounded_labels(area, benchmark(area))


# Reference SQL (DuckDB) stating what each job returns, for tests.

_PANEL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE, LOOKUPS_CTE, panel_cte())

_AREA_MEANS = """,
area AS (
  SELECT country, settlement_name, avg(avg_int_inv) AS avg_int_inv, avg(avg_int_op) AS avg_int_op,
         avg(avg_int_inter) AS avg_int_inter, avg(cui_survey_int) AS cui_survey_int
  FROM panel GROUP BY country, settlement_name
),
area_index AS (""" + index_select("area", "country, settlement_name") + "\n)"

YEARLY_INTEGRITY_INDEX_SQL = _PANEL + index_select("panel", "country, settlement_name, year")

AREA_INTEGRITY_INDEX_SQL = _PANEL + _AREA_MEANS + "\nSELECT * FROM area_index"

INDEX_BENCHMARK_SQL = _PANEL + _AREA_MEANS + """
SELECT avg(integrity_index) AS benchmark, count(*) AS n_areas FROM area_index"""

AREA_INDEX_RANKING_SQL = _PANEL + _AREA_MEANS + """
SELECT country, settlement_name, integrity_index,
  row_number() OVER (ORDER BY integrity_index DESC, country COLLATE "C", settlement_name COLLATE "C")::INT AS rank
FROM area_index"""

PILLAR_BREAKDOWN_SQL = _PANEL + _AREA_MEANS + """
SELECT country, settlement_name, indicator, value, integrity_index, (SELECT avg(integrity_index) FROM area_index) AS benchmark
FROM (
  SELECT country, settlement_name, 'Investment' AS indicator, pillar_inv AS value, integrity_index FROM area_index
  UNION ALL SELECT country, settlement_name, 'Operations', pillar_ops, integrity_index FROM area_index
  UNION ALL SELECT country, settlement_name, 'Interactions', pillar_cui, integrity_index FROM area_index
)"""

INDEX_TREND_SQL = _PANEL + _AREA_MEANS + """,
yearly AS (""" + index_select("panel", "country, settlement_name, year") + """
)
SELECT country, settlement_name, year, integrity_index, (SELECT avg(integrity_index) FROM area_index) AS benchmark
FROM yearly"""

TOP_AREAS_YEARLY_INDEX_SQL = with_ctes(
    CURRENT_CTE,
    SCORES_CTE,
    SECTOR_CTE,
    LOOKUPS_CTE,
    """
top AS (
  SELECT buyer_city FROM sector GROUP BY buyer_city HAVING count(*) >= 10
  ORDER BY count(*) DESC, buyer_city ASC NULLS LAST LIMIT 10
),
top_sector AS (
  SELECT * FROM sector WHERE buyer_city IN (SELECT buyer_city FROM top)
     OR (buyer_city IS NULL AND EXISTS (SELECT 1 FROM top WHERE buyer_city IS NULL))
)""",
    panel_cte("top_sector"),
) + index_select("panel", "country, settlement_name, year")

YEARLY_INDEX_CHANGE_SQL = _PANEL + """,
yearly AS (""" + index_select("panel", "country, settlement_name, year") + """
)
SELECT country, settlement_name, year, lag(year) OVER w AS prev_year, integrity_index,
  integrity_index - lag(integrity_index) OVER w AS integrity_index_change,
  pillar_inv - lag(pillar_inv) OVER w AS pillar_inv_change,
  pillar_ops - lag(pillar_ops) OVER w AS pillar_ops_change,
  pillar_cui - lag(pillar_cui) OVER w AS pillar_cui_change
FROM yearly WHERE year IS NOT NULL
WINDOW w AS (PARTITION BY country, settlement_name ORDER BY year)"""



def _scenario(name: str, left_out: str = "", survey: str = "s.cui_survey_int") -> str:
    """Area means of one scenario, from the sector contracts with one flag left out."""
    flags = [f for f in ("singleb", "ncft", "corr_proc", "corr_submp", "corr_decp") if f != left_out]
    total = " + ".join(f"CASE WHEN {f} = 99 THEN 0 ELSE {f} END" for f in flags)
    known = " + ".join(f"({f} <> 99)::INT" for f in flags)
    means = ", ".join(
        f"avg(CASE WHEN {c} = 1 THEN score END) AS {m}"
        for c, m in (("inv_contract", "avg_int_inv"), ("op_contract", "avg_int_op"), ("inter_contract", "avg_int_inter"))
    )
    return f"""
  SELECT '{name}' AS scenario, country, p.settlement_name, avg(avg_int_inv) AS avg_int_inv, avg(avg_int_op) AS avg_int_op,
         avg(avg_int_inter) AS avg_int_inter, avg({survey}) AS cui_survey_int
  FROM (
    SELECT country, settlement_name, year, {means}
    FROM (SELECT *, 100 - ({total})::DOUBLE / nullif({known}, 0) AS score FROM sector)
    GROUP BY country, settlement_name, year
  ) p LEFT JOIN surveys s ON p.settlement_name = s.settlement_name AND p.year = s.year
  GROUP BY country, p.settlement_name"""


INDEX_ROBUSTNESS_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE, LOOKUPS_CTE) + ",\nweighted AS (" + " UNION ALL ".join(
    [_scenario("base"), _scenario("no_survey", survey="NULL::DOUBLE")]
    + [_scenario(f"no_{flag}", flag) for flag in ("singleb", "ncft", "corr_proc", "corr_submp", "corr_decp")]
) + "\n),\nequal AS (" + _scenario("equal_weights") + "\n),\nscored AS (" + (
    index_select("weighted", "scenario, country, settlement_name")
    + "\nUNION ALL" + index_select("equal", "scenario, country, settlement_name", (1, 1, 1))
) + """
),
ranks AS (
  SELECT scenario, country, settlement_name, integrity_index,
         rank() OVER (PARTITION BY scenario ORDER BY round(integrity_index, 6) DESC)::INT AS rank
  FROM scored
)
SELECT r.*, r.rank - b.rank AS rank_change
FROM ranks r LEFT JOIN (SELECT * FROM ranks WHERE scenario = 'base') b
  ON r.country IS NOT DISTINCT FROM b.country AND r.settlement_name IS NOT DISTINCT FROM b.settlement_name"""
