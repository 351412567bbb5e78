"""Shared stages of the jobs: current contracts, scores, sector contracts, panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions.text import WHITESPACE
from hydrotrust.operators.classify import SECTOR_INPUTS, sector_contracts, select_areas
from hydrotrust.operators.lookups import ppp_factors, survey_scores, validate_lookup
from hydrotrust.operators.panel import attach_lookups, panel_aggregates
from hydrotrust.operators.risk import score_contracts
from hydrotrust.session import materialise, run_folder
from hydrotrust.sources.csv import BYTE_ORDER_MARK
from hydrotrust.sources.tables import read_lookup, read_table
from hydrotrust.sources.tenders import load_current_contracts


def scored_contracts(
    spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT, keep: Sequence[str] | None = None
) -> DataFrame:
    """Current contracts with every red flag, ``cri`` and ``cri_integrity``.

    ``keep`` names the contract columns the caller reads (all when None); only
    those are written with the scores.
    """
    return score_contracts(load_current_contracts(spark, data_dir), config, keep)


def sector_table(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Scored sector contracts with match flags, classes and panel keys."""
    codes = read_table(spark, data_dir, "cpv_codes")
    return sector_contracts(scored_contracts(spark, data_dir, config, keep=SECTOR_INPUTS), codes, config)


def unscored_sector_table(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Sector contracts with match flags, classes and panel keys, for jobs that read no score."""
    current = load_current_contracts(spark, data_dir).select("contract_id", *SECTOR_INPUTS)
    return sector_contracts(current, read_table(spark, data_dir, "cpv_codes"), config)


def trimmed_names(lookup: DataFrame) -> DataFrame:
    """The lookup with area names as the panel has them: without outer white space or byte-order mark."""
    return lookup.withColumn("settlement_name", F.btrim("settlement_name", F.lit(WHITESPACE + BYTE_ORDER_MARK)))


def validated_pipe_lengths(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Pipe lengths with one row per area-year, and the rejected rows."""
    return validate_lookup(trimmed_names(read_lookup(spark, data_dir, "pipe_lengths")), ["settlement_name", "year"])


def validated_surveys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Survey counts with one row per area-year, and the rejected rows."""
    return validate_lookup(trimmed_names(read_lookup(spark, data_dir, "bribery_surveys")), ["settlement_name", "year"])


def build_panel(spark: SparkSession, data_dir: str, sector: DataFrame, config: IndexConfig = DEFAULT) -> DataFrame:
    """Area-year panel of ``sector`` contracts with pipe lengths, PPP and survey scores."""
    pipes, _ = validated_pipe_lengths(spark, data_dir)
    surveys, _ = validated_surveys(spark, data_dir)
    ppp = ppp_factors(read_lookup(spark, data_dir, "indicator_values"), config)
    return attach_lookups(panel_aggregates(sector), pipes, survey_scores(surveys), ppp)


def area_year_panel_table(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """The persisted panel the index jobs read: the one that ``config.panel`` names, else built and written."""
    if config.panel:
        panel = spark.read.parquet(config.panel)
        return panel if config.areas is None else select_areas(panel, config.areas)
    sector = sector_table(spark, data_dir, config)
    if config.areas is not None:
        sector = select_areas(sector, config.areas)
    return materialise(build_panel(spark, data_dir, sector, config), "area_year_panel")


def index_panel(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """The panel the index reads; with ``use_pipe_model`` it carries the fitted ``pipe_int``."""
    panel = area_year_panel_table(spark, data_dir, config)
    if not config.use_pipe_model:
        return panel
    from hydrotrust.operators import models

    rows = materialise(models.pipe_model_rows(panel), "pipe_model_rows")
    scores = models.pipe_growth_scores(rows, models.fit_pipe_growth(rows))
    return models.attach_pipe_int(panel, scores)


def output_folder(spark: SparkSession, name: str, output: str | None) -> str:
    """``output`` if given, else a fresh folder below the shared checkpoint folder."""
    return output or run_folder(spark, name)
