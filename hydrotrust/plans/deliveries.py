"""The published yearly index, brought up to date with newly delivered records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.operators.deliveries import IndexStore
from hydrotrust.operators.lookups import survey_scores
from hydrotrust.plans.common import output_folder, validated_surveys
from hydrotrust.plans.reference_sql import (
    LOOKUPS_CTE,
    banded_cte,
    current_cte,
    deciled_cte,
    index_select,
    panel_cte,
    periods_cte,
    score_cte,
    sector_cte,
    with_ctes,
)
from hydrotrust.sources.csv import write_index_csv
from hydrotrust.sources.tables import read_table
from hydrotrust.sources.tenders import current_contracts, read_tenders

#: Records from this time on are the delivery; those before it are published.
SINCE = datetime(2023, 1, 1)


def index_delivery_update(
    spark: SparkSession, data_dir: str, output: str | None = None, since: datetime = SINCE,
    config: IndexConfig = DEFAULT,
) -> DataFrame:
    """Publish the index of the records before ``since``, then apply those delivered from then on.

    Returns the index and the number of contracts of each area-year before and
    after.  The store is written to ``output``, with the updated yearly index as
    CSV in its folder ``yearly_index``; ``IndexStore`` applies later deliveries.
    """
    root = output_folder(spark, "index_store", output)
    surveys, _ = validated_surveys(spark, data_dir)
    store = IndexStore(spark, root, read_table(spark, data_dir, "cpv_codes"), survey_scores(surveys), config)
    tenders, delivered = read_tenders(spark, data_dir), F.col("recorded_at") >= F.lit(since).cast("timestamp_ntz")
    store.publish(current_contracts(tenders.where(~delivered)))
    changed = store.apply(current_contracts(tenders.where(delivered)), delivery=1)
    write_index_csv(store.yearly_index(1), f"{root}/yearly_index")
    return changed


# Reference SQL (DuckDB) stating what the job returns, for tests: both indices built from scratch.

_CUT = f"TIMESTAMP '{SINCE:%Y-%m-%d %H:%M:%S}'"

INDEX_DELIVERY_UPDATE_SQL = with_ctes(
    LOOKUPS_CTE,
    current_cte("old", f"recorded_at < {_CUT}"),
    periods_cte("old", "old_periods"),
    deciled_cte("old_periods", "old_deciles"),
    score_cte("old_deciles", "old_scores"),
    sector_cte("old_scores", "old_sector"),
    panel_cte("old_sector", "old_panel"),
    current_cte("new"),
    periods_cte("new", "new_periods"),
    banded_cte("new_periods", "new_deciles", "old_deciles"),
    score_cte("new_deciles", "new_scores"),
    sector_cte("new_scores", "new_sector"),
    panel_cte("new_sector", "new_panel"),
) + ",\nold_index AS (" + index_select("old_panel", "country, settlement_name, year") + "\n),\nnew_index AS (" + (
    index_select("new_panel", "country, settlement_name, year")
) + f"""
),
sides AS (
  SELECT country, settlement_name, year, integrity_index AS index_before, NULL AS index_after, 0 AS contracts_before,
         0 AS contracts_after, 0 AS n_delivered FROM old_index
  UNION ALL SELECT country, settlement_name, year, NULL, integrity_index, 0, 0, 0 FROM new_index
  UNION ALL SELECT country, settlement_name, year, NULL, NULL, count_total, 0, 0 FROM old_panel
  UNION ALL SELECT country, settlement_name, year, NULL, NULL, 0, count_total, 0 FROM new_panel
  UNION ALL SELECT country, settlement_name, year, NULL, NULL, 0, 0, 1 FROM new_sector WHERE recorded_at >= {_CUT}
)
SELECT country, settlement_name, year, max(index_before) AS index_before, max(index_after) AS index_after,
       sum(contracts_before)::BIGINT AS contracts_before, sum(contracts_after)::BIGINT AS contracts_after,
       sum(n_delivered)::BIGINT AS n_delivered
FROM sides GROUP BY country, settlement_name, year
HAVING max(index_before) IS NOT NULL OR max(index_after) IS NOT NULL"""
