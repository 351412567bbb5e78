"""Monitoring jobs: buyer and bidder profiles, flag prevalence, audits and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.operators import audits
from hydrotrust.operators.classify import add_sector_flags
from hydrotrust.operators.coverage import area_spellings, code_coverage
from hydrotrust.operators.signals import keyword_evidence, split_purchases
from hydrotrust.plans.common import output_folder, scored_contracts, trimmed_names, unscored_sector_table
from hydrotrust.plans.reference_sql import CURRENT_CTE, REVISIONS_CTE, SCORES_CTE, SECTOR_CTE, fold_sql, with_ctes
from hydrotrust.functions.text import fold_text
from hydrotrust.session import materialise
from hydrotrust.sources.tables import read_table
from hydrotrust.sources.tenders import clean_tenders, current_contracts, load_current_contracts, read_tenders


def buyer_integrity_profile(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Contracts, single-bid share, mean integrity and value per buying organisation."""
    return audits.buyer_profiles(scored_contracts(spark, data_dir, config, keep=("country", "buyer_name", "tender_finalprice")))


def bidder_integrity_profile(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Contracts won, distinct buyers, single-bid share and mean integrity per bidder."""
    return audits.bidder_profiles(
        scored_contracts(spark, data_dir, config, keep=("country", "buyer_name", "bidder_name", "tender_finalprice"))
    ).select(
        "country", "bidder_folded", "n_contracts", "n_buyers", "single_bid_share", "avg_cri_integrity", "total_value"
    )


def red_flag_prevalence(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Contracts per year at each level of each red flag, with the year's share."""
    return audits.flag_prevalence(scored_contracts(spark, data_dir, config, keep=("tender_year",)))


def procedure_type_audit(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Each raw procedure type, its frequency and the flag it maps to."""
    from hydrotrust.operators.risk import add_periods_and_flags
    from hydrotrust.sources.tenders import load_current_contracts

    return audits.procedure_audit(add_periods_and_flags(load_current_contracts(spark, data_dir), config))


def sector_match_audit(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Sector contracts per year by the combination of rules that selected them."""
    return audits.sector_match_audit(unscored_sector_table(spark, data_dir, config))


def area_name_variants(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Areas under several spellings of their name, which break up the panel and miss its lookups."""
    pipes, surveys = (trimmed_names(read_table(spark, data_dir, name)) for name in ("pipe_lengths", "bribery_surveys"))
    return area_spellings(unscored_sector_table(spark, data_dir, config), pipes, surveys)


def sector_code_coverage(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """How well the sector code lookup covers the contracts of each code: codes to add, correct or drop."""
    codes = read_table(spark, data_dir, "cpv_codes")
    return code_coverage(add_sector_flags(load_current_contracts(spark, data_dir), codes, config), codes)


def split_purchase_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that may be parts of one purchase, split to avoid open competition."""
    return split_purchases(load_current_contracts(spark, data_dir))


def sector_keyword_evidence(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """How every word in titles and names goes with sector codes, to adapt the keyword rules to another language."""
    return keyword_evidence(load_current_contracts(spark, data_dir), read_table(spark, data_dir, "cpv_codes"), config)


def bidder_area_concentration(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Share of sector contract value won by each bidder per area-year, as a Herfindahl index and top bidder.

    A high index or top share flags a local market captured by one supplier.
    """
    return audits.bidder_concentration(unscored_sector_table(spark, data_dir, config))


def revision_flag_changes(spark: SparkSession, data_dir: str, config: IndexConfig = DEFAULT) -> DataFrame:
    """Per contract revision in the feed: its single-bid, no-call and procedure flags and which changed.

    Shows revisions that altered red flags, including after the contract was
    awarded.  The decile flags are left out: their bands are defined over
    current contracts only.
    """
    from hydrotrust.operators.risk import add_periods_and_flags

    return audits.revision_changes(add_periods_and_flags(clean_tenders(read_tenders(spark, data_dir)), config))


def buyer_supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dependent each buying organisation is on its suppliers, over all its current contracts.

    Per (country, folded buyer name): the Herfindahl index of the value it
    awarded over winning bidders, its top supplier and that supplier's share.
    A buyer that sends most of its spending to one supplier is a favouritism
    signal the red flags do not see.
    """
    current = load_current_contracts(spark, data_dir).select("country", "buyer_name", "bidder_name", "tender_finalprice")
    named = current.withColumn("buyer_folded", fold_text(F.col("buyer_name"))).where(F.col("buyer_folded").isNotNull())
    return audits.bidder_concentration(named, keys=("country", "buyer_folded"))


def tender_data_quality(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Counts of every data quality check; failing contracts are written to a quarantine table."""
    raw = read_tenders(spark, data_dir)
    current = materialise(current_contracts(raw), "current_contracts")
    root = output_folder(spark, "tender_quality", output)
    audits.quality_failures(current).write.mode("overwrite").parquet(f"{root}/quarantine")
    return audits.feed_quality(raw, current)


def _profile_sql(name_col: str, extra: str = "") -> str:
    folded = fold_sql(name_col)
    return f"""
  count(*) AS n_contracts,{extra}
  CASE WHEN count(*) FILTER (WHERE singleb <> 99) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE singleb = 100))::DOUBLE / count(*) FILTER (WHERE singleb <> 99) END
    AS single_bid_share,
  avg(cri_integrity) AS avg_cri_integrity,
  sum(coalesce(tender_finalprice, 0)) AS total_value
FROM scores WHERE {folded} IS NOT NULL"""


# Reference SQL (DuckDB) stating what each job returns, for tests.
BUYER_INTEGRITY_PROFILE_SQL = with_ctes(CURRENT_CTE, SCORES_CTE) + f"""
SELECT country, {fold_sql('buyer_name')} AS buyer_folded,{_profile_sql('buyer_name')}
GROUP BY 1, 2"""

BIDDER_INTEGRITY_PROFILE_SQL = with_ctes(CURRENT_CTE, SCORES_CTE) + f"""
SELECT country, {fold_sql('bidder_name')} AS bidder_folded,{_profile_sql('bidder_name', ' count(DISTINCT ' + fold_sql('buyer_name') + ') AS n_buyers,')}
GROUP BY 1, 2"""

RED_FLAG_PREVALENCE_SQL = with_ctes(CURRENT_CTE, SCORES_CTE) + """,
stacked AS (
  SELECT tender_year, 'singleb' AS flag, singleb AS level FROM scores
  UNION ALL SELECT tender_year, 'ncft', ncft FROM scores
  UNION ALL SELECT tender_year, 'corr_proc', corr_proc FROM scores
  UNION ALL SELECT tender_year, 'corr_submp', corr_submp FROM scores
  UNION ALL SELECT tender_year, 'corr_decp', corr_decp FROM scores
)
SELECT tender_year, flag, level::INT AS level, count(*) AS n_contracts,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY tender_year, flag) AS share
FROM stacked GROUP BY tender_year, flag, level"""

PROCEDURE_TYPE_AUDIT_SQL = with_ctes(CURRENT_CTE, SCORES_CTE) + """
SELECT tender_proceduretype, count(*) AS n_contracts, any_value(corr_proc) AS corr_proc
FROM scores GROUP BY tender_proceduretype"""

SECTOR_MATCH_AUDIT_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE) + """
SELECT year, water_cpv, water_buyername, water_tendertitle, water_biddername, count(*) AS n_contracts
FROM sector GROUP BY ALL"""

_DAYS = "floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)"
_ADVERT = _DAYS.format(a="tender_publications_firstcallfortenderdate", b="tender_biddeadline")
_DECISION = _DAYS.format(a="tender_biddeadline", b="tender_publications_firstdcontractawarddate")

TENDER_DATA_QUALITY_SQL = with_ctes(CURRENT_CTE) + f"""
SELECT 'rows' AS check, count(*) AS n_rows FROM tenders
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM tenders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tenders))
UNION ALL SELECT 'superseded_revisions', count(*) FROM (SELECT DISTINCT * FROM tenders) t
  WHERE revision < (SELECT max(revision) FROM tenders m WHERE m.contract_id = t.contract_id)
UNION ALL SELECT 'contracts', count(*) FROM current
  UNION ALL SELECT 'null:contract_id', count(*) FILTER (WHERE contract_id IS NULL) FROM current
  UNION ALL SELECT 'null:revision', count(*) FILTER (WHERE revision IS NULL) FROM current
  UNION ALL SELECT 'null:recorded_at', count(*) FILTER (WHERE recorded_at IS NULL) FROM current
  UNION ALL SELECT 'null:country', count(*) FILTER (WHERE country IS NULL) FROM current
  UNION ALL SELECT 'null:buyer_city', count(*) FILTER (WHERE buyer_city IS NULL) FROM current
  UNION ALL SELECT 'null:buyer_name', count(*) FILTER (WHERE buyer_name IS NULL) FROM current
  UNION ALL SELECT 'null:bidder_name', count(*) FILTER (WHERE bidder_name IS NULL) FROM current
  UNION ALL SELECT 'null:tender_title', count(*) FILTER (WHERE tender_title IS NULL) FROM current
  UNION ALL SELECT 'null:tender_cpvs', count(*) FILTER (WHERE tender_cpvs IS NULL) FROM current
  UNION ALL SELECT 'null:tender_year', count(*) FILTER (WHERE tender_year IS NULL) FROM current
  UNION ALL SELECT 'null:tender_finalprice', count(*) FILTER (WHERE tender_finalprice IS NULL) FROM current
  UNION ALL SELECT 'null:tender_recordedbidscount', count(*) FILTER (WHERE tender_recordedbidscount IS NULL) FROM current
  UNION ALL SELECT 'null:tender_publications_firstcallfortenderdate', count(*) FILTER (WHERE tender_publications_firstcallfortenderdate IS NULL) FROM current
  UNION ALL SELECT 'null:tender_biddeadline', count(*) FILTER (WHERE tender_biddeadline IS NULL) FROM current
  UNION ALL SELECT 'null:tender_publications_firstdcontractawarddate', count(*) FILTER (WHERE tender_publications_firstdcontractawarddate IS NULL) FROM current
  UNION ALL SELECT 'null:tender_proceduretype', count(*) FILTER (WHERE tender_proceduretype IS NULL) FROM current
  UNION ALL SELECT 'null:tender_isawarded', count(*) FILTER (WHERE tender_isawarded IS NULL) FROM current
UNION ALL SELECT 'negative_bids', count(*) FILTER (WHERE tender_recordedbidscount < 0) FROM current
UNION ALL SELECT 'zero_price', count(*) FILTER (WHERE tender_finalprice = 0) FROM current
UNION ALL SELECT 'negative_advert', count(*) FILTER (WHERE tender_biddeadline < tender_publications_firstcallfortenderdate)
  FROM current
UNION ALL SELECT 'long_advert', count(*) FILTER (WHERE {_ADVERT} > 365) FROM current
UNION ALL SELECT 'decision_out_of_range', count(*) FILTER (WHERE tender_biddeadline IS NOT NULL
  AND tender_publications_firstdcontractawarddate IS NOT NULL AND NOT ({_DECISION} BETWEEN 1 AND 365)) FROM current
UNION ALL SELECT 'year_mismatch', count(*) FILTER (WHERE tender_year <> year(tender_publications_firstcallfortenderdate))
  FROM current
UNION ALL SELECT 'unknown_code', count(*) FILTER (WHERE NOT regexp_full_match(tender_cpvs, '[0-9]{{8}}(-[0-9])?'))
  FROM current"""

def _concentration_sql(source: str, keys: tuple[str, ...]) -> str:
    """Bidder value concentration per group of ``keys`` over the ``source`` rows."""
    k = ", ".join(keys)
    n = len(keys)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM r.{c}" for c in keys)
    return f""",
won AS (
  SELECT {k}, {fold_sql('bidder_name')} AS bidder_folded,
         count(*) AS n_won, sum(coalesce(tender_finalprice, 0)) AS value_won
  FROM {source} GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY value_won DESC, bidder_folded COLLATE "C") AS rk
  FROM won WHERE bidder_folded IS NOT NULL
),
agg AS (
  SELECT {k},
    sum(n_won)::BIGINT AS n_contracts,
    coalesce(sum(n_won) FILTER (WHERE bidder_folded IS NULL), 0)::BIGINT AS n_unattributed,
    count(bidder_folded) AS n_bidders,
    coalesce(sum(value_won) FILTER (WHERE bidder_folded IS NOT NULL), 0) AS named_value,
    sum(value_won * value_won) FILTER (WHERE bidder_folded IS NOT NULL) AS sum_sq,
    max(value_won) FILTER (WHERE bidder_folded IS NOT NULL) AS top_value
  FROM won GROUP BY ALL
)
SELECT {", ".join(f"a.{c}" for c in keys)}, a.n_contracts, a.n_unattributed, a.n_bidders, a.named_value,
  CASE WHEN a.named_value <> 0 THEN a.sum_sq / (a.named_value * a.named_value) END AS hhi,
  CASE WHEN a.named_value <> 0 THEN r.bidder_folded END AS top_bidder,
  CASE WHEN a.named_value <> 0 THEN a.top_value / a.named_value END AS top_bidder_share
FROM agg a LEFT JOIN ranked r ON r.rk = 1 AND {on}"""


BIDDER_AREA_CONCENTRATION_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE) + _concentration_sql(
    "sector", ("country", "settlement_name", "year")
)

BUYER_SUPPLIER_CONCENTRATION_SQL = with_ctes(CURRENT_CTE) + f""",
buyers AS (
  SELECT country, {fold_sql('buyer_name')} AS buyer_folded, bidder_name, tender_finalprice FROM current
  WHERE {fold_sql('buyer_name')} IS NOT NULL
)""" + _concentration_sql("buyers", ("country", "buyer_folded"))

REVISION_FLAG_CHANGES_SQL = with_ctes(REVISIONS_CTE) + """,
flagged AS (
  SELECT contract_id, revision, recorded_at, tender_isawarded,
    CASE WHEN tender_recordedbidscount IS NULL THEN 99 WHEN tender_recordedbidscount > 1 THEN 0 ELSE 100 END AS singleb,
    CASE WHEN tender_biddeadline IS NULL AND tender_isawarded THEN 100 ELSE 0 END AS ncft,
    CASE WHEN tender_proceduretype = 'OPEN' THEN 0
         WHEN tender_proceduretype IN ('APPROACHING_BIDDERS', 'DESIGN_CONTEST', 'OTHER', 'DPS_PURCHASE',
                                       'NEGOTIATED_WITH_PUBLICATION') THEN 50
         WHEN tender_proceduretype = 'RESTRICTED' THEN 100 ELSE 99 END AS corr_proc
  FROM revisions
),
lagged AS (
  SELECT *, lag(revision) OVER w AS prev_revision, lag(tender_isawarded) OVER w AS prev_awarded,
    singleb <> lag(singleb) OVER w AS singleb_changed, ncft <> lag(ncft) OVER w AS ncft_changed,
    corr_proc <> lag(corr_proc) OVER w AS corr_proc_changed
  FROM flagged WINDOW w AS (PARTITION BY contract_id ORDER BY revision)
)
SELECT contract_id, revision, recorded_at, prev_revision, singleb, ncft, corr_proc, prev_awarded,
  singleb_changed, ncft_changed, corr_proc_changed,
  singleb_changed::INT + ncft_changed::INT + corr_proc_changed::INT AS n_flag_changes
FROM lagged"""


AREA_NAME_VARIANTS_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE) + f""",
names AS (
  SELECT country, settlement_name, count(*) AS n_contracts, 0 AS length_years, 0 AS survey_years
  FROM sector WHERE settlement_name IS NOT NULL GROUP BY country, settlement_name
),
listed AS (
  SELECT trim(settlement_name) AS settlement_name, count(DISTINCT year) AS length_years, 0 AS survey_years
  FROM pipe_lengths GROUP BY 1
  UNION ALL
  SELECT trim(settlement_name), 0, count(DISTINCT year) FROM bribery_surveys GROUP BY 1
),
spelled AS (
  SELECT country, settlement_name, area, sum(n_contracts)::BIGINT AS n_contracts,
         sum(length_years)::BIGINT AS length_years, sum(survey_years)::BIGINT AS survey_years
  FROM (
    SELECT *, regexp_replace({fold_sql('settlement_name')}, '\\s+', ' ', 'g') AS area FROM names
    UNION ALL
    SELECT a.country, l.settlement_name, 0, l.length_years, l.survey_years, a.area
    FROM (SELECT *, regexp_replace({fold_sql('settlement_name')}, '\\s+', ' ', 'g') AS area FROM listed) l
    JOIN (SELECT DISTINCT country, regexp_replace({fold_sql('settlement_name')}, '\\s+', ' ', 'g') AS area FROM names) a
      USING (area)
    WHERE l.settlement_name <> ''
  )
  GROUP BY country, settlement_name, area
)
SELECT country, settlement_name,
       first_value(settlement_name) OVER (PARTITION BY country, area ORDER BY n_contracts DESC, settlement_name) AS main_name,
       n_contracts, length_years, survey_years
FROM spelled QUALIFY count(*) OVER (PARTITION BY country, area) > 1"""

SECTOR_CODE_COVERAGE_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE) + """,
found AS (
  SELECT substr(m.tender_cpvs, 1, 8) AS code, m.water_cpv, m.water_tendertitle, m.tender_finalprice,
         m.contract_id IN (SELECT contract_id FROM sector) AS in_sector
  FROM sector_matched m WHERE m.tender_cpvs IS NOT NULL
),
codes AS (SELECT code FROM found UNION SELECT cpv_short_8 FROM cpv_codes)
SELECT c.code, c.code IN (SELECT cpv_short_8 FROM cpv_codes) AS listed, count(f.code) AS n_contracts,
  coalesce(sum(water_cpv), 0)::BIGINT AS n_exact, coalesce(sum(water_tendertitle), 0)::BIGINT AS n_title,
  count(*) FILTER (in_sector) AS n_sector,
  count(*) FILTER (NOT in_sector AND c.code IN (SELECT cpv_short_8 FROM cpv_codes)) AS n_missed,
  coalesce(sum(tender_finalprice) FILTER (NOT in_sector AND c.code IN (SELECT cpv_short_8 FROM cpv_codes)), 0)::DOUBLE AS value_missed
FROM codes c LEFT JOIN found f USING (code) GROUP BY c.code"""

SPLIT_PURCHASE_SIGNALS_SQL = with_ctes(CURRENT_CTE) + f""",
related AS (
  SELECT *, tender_publications_firstcallfortenderdate AS call, {fold_sql('buyer_name')} AS buyer,
         {fold_sql('bidder_name')} AS bidder, substr(tender_cpvs, 1, 2) AS division
  FROM current
  WHERE buyer_name IS NOT NULL AND bidder_name IS NOT NULL AND tender_cpvs IS NOT NULL
    AND tender_publications_firstcallfortenderdate IS NOT NULL
)
SELECT a.contract_id, count(*) AS n_together, min(b.call) AS first_call,
       coalesce(sum(b.tender_finalprice), 0) AS value_together, max(b.tender_finalprice) AS largest_price
FROM related a JOIN related b
  ON a.country = b.country AND a.buyer = b.buyer AND a.bidder = b.bidder AND a.division = b.division
     AND b.call BETWEEN a.call - INTERVAL 30 DAY AND a.call
GROUP BY a.contract_id HAVING count(*) > 1"""

SECTOR_KEYWORD_EVIDENCE_SQL = with_ctes(CURRENT_CTE, SCORES_CTE, SECTOR_CTE) + f""",
words AS (
  SELECT field, unnest(list_distinct(regexp_extract_all(text, '\\p{{L}}+'))) AS word,
         coalesce(substr(tender_cpvs, 1, 8) IN (SELECT cpv_short_8 FROM cpv_codes), false) AS listed,
         contract_id NOT IN (SELECT contract_id FROM sector) AS outside
  FROM (
    SELECT *, 'title' AS field, {fold_sql('tender_title')} AS text FROM current
    UNION ALL SELECT *, 'buyer', {fold_sql('buyer_name')} FROM current
    UNION ALL SELECT *, 'bidder', {fold_sql('bidder_name')} FROM current
  )
)
SELECT field, word, count(*) AS n_contracts, count(*) FILTER (listed) AS n_listed,
       count(*) FILTER (outside) AS n_outside, count(*) FILTER (listed AND outside) AS n_outside_listed
FROM words GROUP BY field, word"""
