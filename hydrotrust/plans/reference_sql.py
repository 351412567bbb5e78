"""Shared pieces of the DuckDB reference SQL used to test the jobs.

Each job module holds a top-level ``*_SQL`` constant that states, in plain SQL
over the input tables (registered as views under their names), what the job
returns.  The constants are built from the common table expressions below so
that every statement reads the raw feed itself: current rows, scores, sector
selection and the panel are spelled out once here.
"""

from __future__ import annotations

from hydrotrust import config, schemas

_TEXT = set(schemas.TENDER_STRING_COLUMNS)


def _clean(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '') AS {col}"


_SELECT_CLEAN = ",\n    ".join(_clean(f.name) if f.name in _TEXT else f.name for f in schemas.TENDERS.fields)


def fold_sql(col: str) -> str:
    """Folded text in DuckDB: lower case, accents stripped, special Latin letters spelled out."""
    out = f"strip_accents(lower({col}))"
    for src, dst in (("ß", "ss"), ("æ", "ae"), ("ø", "o"), ("œ", "oe"), ("đ", "d"), ("ł", "l")):
        out = f"replace({out}, '{src}', '{dst}')"
    return out


def _any(col: str, words) -> str:
    return " OR ".join(f"contains({col}, '{w}')" for w in words)


def current_cte(name: str, where: str = "true") -> str:
    """Current contracts among some tenders: highest revision per contract, text trimmed, empty text NULL."""
    return f"""
{name} AS (
  SELECT * FROM (
    SELECT
    {_SELECT_CLEAN}
    FROM tenders WHERE {where}
  )
  QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY revision DESC, recorded_at DESC) = 1
)"""


CURRENT_CTE = current_cte("current")

# Distinct revisions: copies of a (contract, revision) once, text trimmed.
REVISIONS_CTE = f"""
revisions AS (
  SELECT * FROM (
    SELECT
    {_SELECT_CLEAN}
    FROM tenders
  )
  QUALIFY row_number() OVER (PARTITION BY contract_id, revision ORDER BY recorded_at DESC) = 1
)"""

def periods_cte(source: str, name: str) -> str:
    """Both periods in whole days of every row of ``source``."""
    return f"""
{name} AS (
  SELECT *,
    CASE WHEN a > 365 THEN NULL WHEN a < 0 THEN 0 ELSE a END AS advert_days,
    CASE WHEN d BETWEEN 1 AND 365 THEN d END AS decision_days
  FROM (
    SELECT *,
      CAST(floor((epoch_us(tender_biddeadline) - epoch_us(tender_publications_firstcallfortenderdate)) / 86400000000.0) AS INTEGER) AS a,
      CAST(floor((epoch_us(tender_publications_firstdcontractawarddate) - epoch_us(tender_biddeadline)) / 86400000000.0) AS INTEGER) AS d
    FROM {source}
  )
)"""


def score_cte(source: str, name: str) -> str:
    """All flags and the risk score of every row of ``source``, which has periods and deciles."""
    return f"""
{name}_flagged AS (
  SELECT *,
    CASE WHEN tender_recordedbidscount IS NULL THEN 99 WHEN tender_recordedbidscount > 1 THEN 0 ELSE 100 END AS singleb,
    CASE WHEN tender_biddeadline IS NULL AND tender_isawarded THEN 100 ELSE 0 END AS ncft,
    CASE WHEN tender_proceduretype = 'OPEN' THEN 0
         WHEN tender_proceduretype IN ('APPROACHING_BIDDERS', 'DESIGN_CONTEST', 'OTHER', 'DPS_PURCHASE',
                                       'NEGOTIATED_WITH_PUBLICATION') THEN 50
         WHEN tender_proceduretype = 'RESTRICTED' THEN 100 ELSE 99 END AS corr_proc,
    CASE WHEN submp10 = 1 THEN 0 WHEN submp10 BETWEEN 2 AND 6 THEN 50 WHEN submp10 BETWEEN 7 AND 10 THEN 100
         ELSE 99 END AS corr_submp,
    CASE WHEN decp10 BETWEEN 1 AND 4 THEN 50 WHEN decp10 BETWEEN 5 AND 8 THEN 100 WHEN decp10 BETWEEN 9 AND 10 THEN 0
         ELSE 99 END AS corr_decp
  FROM {source}
),
{name} AS (
  SELECT *, 100 - cri AS cri_integrity FROM (
    SELECT *,
      (CASE WHEN singleb = 99 THEN 0 ELSE singleb END + CASE WHEN ncft = 99 THEN 0 ELSE ncft END
       + CASE WHEN corr_proc = 99 THEN 0 ELSE corr_proc END + CASE WHEN corr_submp = 99 THEN 0 ELSE corr_submp END
       + CASE WHEN corr_decp = 99 THEN 0 ELSE corr_decp END)::DOUBLE
      / ((singleb <> 99)::INT + (ncft <> 99)::INT + (corr_proc <> 99)::INT + (corr_submp <> 99)::INT
         + (corr_decp <> 99)::INT) AS cri
    FROM {name}_flagged
  )
)"""


def deciled_cte(source: str, name: str) -> str:
    """Rows of ``source`` with the deciles of both periods over all of them."""
    return f"""
{name} AS (
  SELECT *,
    CASE WHEN advert_days IS NOT NULL THEN
      ntile(10) OVER (PARTITION BY advert_days IS NULL ORDER BY advert_days, contract_id) END AS submp10,
    CASE WHEN decision_days IS NOT NULL THEN
      ntile(10) OVER (PARTITION BY decision_days IS NULL ORDER BY decision_days, contract_id) END AS decp10
  FROM {source}
)"""


# Periods, deciles, flags and the risk score of every current contract.
SCORES_CTE = ",".join(
    [periods_cte("current", "periods"), deciled_cte("periods", "deciled"), score_cte("deciled", "scores")]
)


def banded_cte(source: str, name: str, banded: str = "deciled") -> str:
    """Rows of ``source`` with the decile of the last ``banded`` contract not after their own (days, contract_id)."""
    pairs = (("submp10", "advert_days"), ("decp10", "decision_days"))
    starts = ",".join(f"""
{name}_{d} AS (
  SELECT min({{'v': {v}, 'k': contract_id}}) AS first FROM {banded} WHERE {d} IS NOT NULL GROUP BY {d}
)""" for d, v in pairs)
    deciles = ",".join(f"""
    CASE WHEN {v} IS NOT NULL THEN greatest(1, (
      SELECT count(*) FROM {name}_{d} WHERE first <= {{'v': s.{v}, 'k': s.contract_id}})) END AS {d}""" for d, v in pairs)
    return f"{starts},\n{name} AS (\n  SELECT *,{deciles}\n  FROM {source} s\n)"


def _org_rule(col: str) -> str:
    return f"CASE WHEN coalesce(({_any(col, config.ORGANISATION_ANY)}) OR (contains({col}, 'housing') AND contains({col}, 'development')), false) THEN 1 ELSE 0 END"


def _in_list(expr: str, values) -> str:
    return f"{expr} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


def sector_cte(source: str, name: str) -> str:
    """Sector contracts of the scored rows of ``source``, with match flags and pillar classes."""
    return f"""
{name}_matched AS (
  SELECT s.*,
    CASE WHEN s.tender_cpvs IN (SELECT cpv_full FROM cpv_codes) THEN 1 ELSE 0 END AS water_cpv,
    {_org_rule(fold_sql('s.buyer_name'))} AS water_buyername,
    {_org_rule(fold_sql('s.bidder_name'))} AS water_biddername,
    CASE WHEN coalesce({_any(fold_sql('s.tender_title'), config.TITLE_ANY)}, false) THEN 1 ELSE 0 END AS water_tendertitle
  FROM {source} s
),
{name} AS (
  SELECT *,
    buyer_city AS settlement_name, tender_year AS year,
    CASE WHEN coalesce({_in_list('substr(tender_cpvs, 1, 2)', config.INVESTMENT_DIVISIONS)}, false) THEN 1 ELSE 0 END AS inv_contract,
    CASE WHEN coalesce({_in_list('substr(tender_cpvs, 1, 2)', config.OPERATIONS_DIVISIONS)}, false) THEN 1 ELSE 0 END AS op_contract,
    water_biddername AS inter_contract,
    CASE WHEN coalesce({_in_list('substr(tender_cpvs, 1, 8)', config.PIPE_CODES)}, false)
           OR coalesce(contains({fold_sql('tender_title')}, 'pipe'), false) THEN 1 ELSE 0 END AS pipe_contract
  FROM {name}_matched
  WHERE water_cpv = 1 OR water_buyername = 1 OR water_tendertitle = 1 OR water_biddername = 1
)"""


SECTOR_CTE = sector_cte("scores", "sector")

# Validated lookups: exact repeats once, keys with differing rows dropped.
LOOKUPS_CTE = """
pipes AS (
  SELECT settlement_name, year, any_value(pipelength) AS pipelength
  FROM (SELECT DISTINCT settlement_name, year, pipelength FROM pipe_lengths)
  GROUP BY settlement_name, year HAVING count(*) = 1
),
surveys AS (
  SELECT settlement_name, year, n, bribes,
    CASE WHEN n = 0 THEN NULL ELSE bribes::DOUBLE / n * 100 END AS cui_bribery,
    100 - CASE WHEN n = 0 THEN NULL ELSE bribes::DOUBLE / n * 100 END AS cui_survey_int
  FROM (
    SELECT settlement_name, year, any_value(n) AS n, any_value(bribes) AS bribes
    FROM (SELECT DISTINCT settlement_name, year, n, bribes FROM bribery_surveys)
    GROUP BY settlement_name, year HAVING count(*) = 1
  )
),
ppp AS (
  SELECT country, value AS bf_wb_ppp FROM indicator_values WHERE indicator = 'PA.NUS.PRVT.PP' AND year = 2020
)"""


def panel_cte(source: str = "sector", name: str = "panel") -> str:
    """Area-year panel over ``source`` sector contracts, enriched with the lookups."""
    return f"""
{name}_sums AS (
  SELECT country, settlement_name, year,
    count(*) AS count_total,
    sum(CASE WHEN inv_contract = 1 THEN 1 END) AS count_inv,
    sum(CASE WHEN op_contract = 1 THEN 1 END) AS count_op,
    sum(CASE WHEN pipe_contract = 1 THEN 1 END) AS count_pipe,
    sum(CASE WHEN inter_contract = 1 THEN 1 END) AS count_int,
    avg(cri_integrity) AS avg_int_all,
    avg(CASE WHEN inv_contract = 1 THEN cri_integrity END) AS avg_int_inv,
    avg(CASE WHEN op_contract = 1 THEN cri_integrity END) AS avg_int_op,
    avg(CASE WHEN pipe_contract = 1 THEN cri_integrity END) AS avg_int_pipe,
    avg(CASE WHEN inter_contract = 1 THEN cri_integrity END) AS avg_int_inter,
    sum(coalesce(tender_finalprice, 0)) AS contract_value_total,
    sum(CASE WHEN inv_contract = 1 THEN coalesce(tender_finalprice, 0) END) AS contract_value_inv,
    sum(CASE WHEN op_contract = 1 THEN coalesce(tender_finalprice, 0) END) AS contract_value_op,
    sum(CASE WHEN pipe_contract = 1 THEN coalesce(tender_finalprice, 0) END) AS contract_value_pipe,
    sum(CASE WHEN inter_contract = 1 THEN coalesce(tender_finalprice, 0) END) AS contract_value_int
  FROM {source}
  GROUP BY country, settlement_name, year
),
{name} AS (
  SELECT a.*, p.pipelength, x.bf_wb_ppp,
    CASE WHEN x.bf_wb_ppp <> 0 THEN a.contract_value_pipe / x.bf_wb_ppp END AS total_pipe_valueinUSD,
    CASE WHEN x.bf_wb_ppp <> 0 THEN a.contract_value_total / x.bf_wb_ppp END AS contract_value_total_IUSD,
    CASE WHEN x.bf_wb_ppp <> 0 THEN a.contract_value_inv / x.bf_wb_ppp END AS contract_value_inv_total_IUSD,
    CASE WHEN x.bf_wb_ppp <> 0 THEN a.contract_value_op / x.bf_wb_ppp END AS contract_value_op_total_IUSD,
    CASE WHEN x.bf_wb_ppp <> 0 THEN a.contract_value_int / x.bf_wb_ppp END AS contract_value_int_total_IUSD,
    s.n, s.bribes, s.cui_bribery, s.cui_survey_int
  FROM {name}_sums a
  LEFT JOIN pipes p ON a.settlement_name = p.settlement_name AND a.year = p.year
  LEFT JOIN surveys s ON a.settlement_name = s.settlement_name AND a.year = s.year
  LEFT JOIN ppp x ON a.country = x.country
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",".join(ctes)


# The index from pillars: at least two pillars, a missing pillar counts 0, weights 119:85:42.
def index_select(source: str, keys: str, weights: tuple = config.DEFAULT_PILLAR_WEIGHTS) -> str:
    inv, ops, cui = weights
    return f"""
SELECT {keys},
  ({inv} * coalesce(pillar_inv, 0) + {ops} * coalesce(pillar_ops, 0) + {cui} * coalesce(pillar_cui, 0))
    / nullif({inv} + {ops} + {cui}, 0) AS integrity_index,
  coalesce(pillar_inv, 0) AS pillar_inv, coalesce(pillar_ops, 0) AS pillar_ops, coalesce(pillar_cui, 0) AS pillar_cui
FROM (
  SELECT *,
    avg_int_inv AS pillar_inv,
    avg_int_op AS pillar_ops,
    CASE WHEN avg_int_inter IS NULL AND cui_survey_int IS NULL THEN NULL
         ELSE (coalesce(avg_int_inter, 0) + coalesce(cui_survey_int, 0))
              / ((avg_int_inter IS NOT NULL)::INT + (cui_survey_int IS NOT NULL)::INT) END AS pillar_cui
  FROM {source}
)
WHERE (pillar_inv IS NOT NULL)::INT + (pillar_ops IS NOT NULL)::INT + (pillar_cui IS NOT NULL)::INT >= 2"""
