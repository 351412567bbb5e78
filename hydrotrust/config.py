"""Default parameters of the integrity index.

Every constant the scoring depends on lives here, in one frozen object, so a
user can override a code list, keyword rule or weight without touching the
operators.  The values below define the water-sector index.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Procedure types that score as partly (50) or fully (100) non-competitive;
# OPEN scores 0 and anything else is unknown (99).  Matching is case-sensitive.
PROCEDURE_OPEN = ("OPEN",)
PROCEDURE_MEDIUM = (
    "APPROACHING_BIDDERS",
    "DESIGN_CONTEST",
    "OTHER",
    "DPS_PURCHASE",
    "NEGOTIATED_WITH_PUBLICATION",
)
PROCEDURE_HIGH = ("RESTRICTED",)

# Two-digit procurement code divisions of the investment pillar.
INVESTMENT_DIVISIONS = ("16", "31", "32", "34", "35", "42", "43", "44", "45", "48", "71")

# Two-digit procurement code divisions of the operations pillar.
OPERATIONS_DIVISIONS = (
    "15", "18", "19", "22", "24", "30", "33", "37", "38", "39", "41", "50", "51", "55", "60",
    "63", "64", "65", "66", "70", "72", "73", "75", "77", "79", "80", "85", "90", "92", "98",
)

# Eight-digit procurement codes of pipe works and pipe supplies.
PIPE_CODES = (
    "44134000", "44160000", "44161000", "44162500", "44163130", "45231100", "45231110",
    "45231112", "45231300", "45232100", "45232121", "45232130", "45232150", "45232411",
    "45232440",
)

# Keyword rules on folded (lower-case, ASCII) text.  A rule matches when the text
# contains any of ``any_of`` or all of one group in ``all_of``.
ORGANISATION_ANY = ("water", "sewe", "pip", "wasre", "irrigation")
ORGANISATION_ALL = (("housing", "development"),)
TITLE_ANY = ("water", "sewe", "pipe", "sanitation", "sanitary")
TITLE_ALL: tuple[tuple[str, ...], ...] = ()
PIPE_TITLE_ANY = ("pipe",)

# Purchasing-power conversion factor indicator and the year it is taken from.
PPP_INDICATOR = "PA.NUS.PRVT.PP"
PPP_YEAR = 2020

# Indicator names whose weights add up to each pillar weight.
PILLAR_INDICATORS = {
    "w_inv": ("pipe_int", "avg_cri_inv_int_100"),
    "w_ops": ("avg_cri_op_int_100",),
    "w_cui": ("cui_survey_int", "avg_cri_inter_int_100"),
}

# Pillar weights of the published index: investment, operations, interactions.
DEFAULT_PILLAR_WEIGHTS = (119.0, 85.0, 42.0)


@dataclass(frozen=True)
class IndexConfig:
    """Parameters of the integrity index; the defaults define the water index."""

    procedure_open: tuple[str, ...] = PROCEDURE_OPEN
    procedure_medium: tuple[str, ...] = PROCEDURE_MEDIUM
    procedure_high: tuple[str, ...] = PROCEDURE_HIGH
    investment_divisions: tuple[str, ...] = INVESTMENT_DIVISIONS
    operations_divisions: tuple[str, ...] = OPERATIONS_DIVISIONS
    pipe_codes: tuple[str, ...] = PIPE_CODES
    organisation_any: tuple[str, ...] = ORGANISATION_ANY
    organisation_all: tuple[tuple[str, ...], ...] = ORGANISATION_ALL
    title_any: tuple[str, ...] = TITLE_ANY
    title_all: tuple[tuple[str, ...], ...] = TITLE_ALL
    pipe_title_any: tuple[str, ...] = PIPE_TITLE_ANY
    ppp_indicator: str = PPP_INDICATOR
    ppp_year: int = PPP_YEAR
    pillar_weights: tuple[float, float, float] = DEFAULT_PILLAR_WEIGHTS
    min_pillars: int = 2
    use_pipe_model: bool = False
    # Folder of a panel that area_year_panel wrote; the index and pipe jobs then read no tenders.
    panel: str | None = None
    # Only these areas enter the panel and the index (all when None).
    areas: tuple[str, ...] | None = None
    top_k: int = 10
    top_minimum: int = 10
    max_period_days: int = 365
    histogram_breaks: tuple[float, ...] = field(
        default_factory=lambda: tuple(round(i / 10, 1) for i in range(11))
    )


DEFAULT = IndexConfig()
