"""Keeps the yearly index up to date from deliveries, without rebuilding it.

The store is a folder of append-only tables, each partitioned by the number of
the delivery:

- ``bands``: the decile bands of the first delivery.  They stay frozen, so a new
  contract never changes the score of another one.
- ``contracts``: the rows that became current with a delivery, cut down to what
  they add to the index.
- ``changes``: what each delivery added to and withdrew from the sums of an
  area-year.
- ``index``: the published rows of every area-year after a delivery.

Integrity scores are summed in whole units of 1/60 point (a score is 100 minus a
mean of at most five multiples of 50), so a withdrawal cancels exactly what was
added.  A delivery reads only earlier deliveries and writes only its own parts,
so one that failed can simply be applied again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotrust.config import DEFAULT, IndexConfig
from hydrotrust.functions.arith import safe_div, weighted_mean
from hydrotrust.operators import index as idx
from hydrotrust.operators.classify import add_pillar_classes, add_sector_flags, is_sector
from hydrotrust.operators.deciles import bands_table, read_bands
from hydrotrust.operators.panel import PANEL_KEYS
from hydrotrust.operators.risk import DECILES, add_periods_and_flags, flagged_table, period_bands, score_on_bands

#: Units of an integrity score per point: every mean of up to five flags is a whole number of them.
UNITS = 60

#: Class flag of a contract and the panel column with the mean integrity of its class.
CLASS_MEANS = {"inv_contract": "avg_int_inv", "op_contract": "avg_int_op", "inter_contract": "avg_int_inter"}

SUMS = ("count_total", *[f"{part}_{c}" for c in CLASS_MEANS for part in ("count", "units")])

VERSION = ("revision", "recorded_at")

#: Contract columns that give the area-year.
PLACE = ("country", "buyer_city", "tender_year")


class IndexStore:
    """The yearly index and what is needed to update it, in one folder."""

    def __init__(self, spark: SparkSession, root: str, codes: DataFrame, surveys: DataFrame,
                 config: IndexConfig = DEFAULT):
        """``codes`` lists the sector's codes; ``surveys`` has one row with ``cui_survey_int`` per area and year."""
        self.spark, self.root, self.config = spark, root.rstrip("/"), config
        self.codes = codes
        self.surveys = surveys.select("settlement_name", "year", "cui_survey_int")

    def _write(self, rows: DataFrame, name: str, delivery: int) -> DataFrame:
        path = f"{self.root}/{name}/delivery={delivery}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _earlier(self, name: str, delivery: int) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{name}/delivery={d}" for d in range(delivery)])

    def publish(self, contracts: DataFrame) -> DataFrame:
        """Start the store from the current ``contracts``: find the bands and index every area-year."""
        flagged = flagged_table(self._classed(contracts), self.config, keep=(*VERSION, *PLACE, "in_sector", *CLASS_MEANS))
        self._write(bands_table(self.spark, period_bands(flagged)), "bands", 0)
        current = self._write(self._contributions(flagged), "contracts", 0)
        changes = self._write(_summed(_signed(current, 1)), "changes", 0)
        return self._write(self._indexed(changes), "index", 0)

    def apply(self, contracts: DataFrame, delivery: int) -> DataFrame:
        """Bring the index up to date with the current rows of the contracts of one more delivery.

        A delivered row counts if its revision is higher than the stored one.
        Returns one row per area-year of the old or the new index, as it was
        and as it is.  Only area-years with a change are computed again.
        """
        delivered = self._contributions(add_periods_and_flags(self._classed(contracts), self.config)).persist()
        try:
            revisions = delivered.select("contract_id", F.col("revision").alias("delivered_revision"))
            known = self._earlier("contracts", delivery).join(revisions, "contract_id")
            # An earlier delivery may have replaced a stored row already.
            stored = known.groupBy("contract_id", "delivered_revision").agg(
                F.max_by(F.struct(*delivered.columns), "revision").alias("row")
            ).persist()
            late = stored.where("row.revision >= delivered_revision")
            current = self._write(delivered.join(late, "contract_id", "left_anti"), "contracts", delivery)
            withdrawn = stored.where("row.revision < delivered_revision").select("row.*")
            signed = _signed(current, 1).unionByName(_signed(withdrawn, -1))
            changes = self._write(_summed(signed), "changes", delivery)
            stored.unpersist()
        finally:
            delivered.unpersist()

        published = self.spark.read.parquet(f"{self.root}/index/delivery={delivery - 1}")
        sums = self._earlier("changes", delivery)
        touched = changes.select(*PANEL_KEYS).alias("touched")
        before = sums.join(touched, _same(sums, "touched"), "left_semi")
        renewed = self._indexed(_summed(before.unionByName(changes)))
        kept = published.join(touched, _same(published, "touched"), "left_anti")
        index = self._write(kept.unionByName(renewed), "index", delivery)
        return _compared(published, index, changes)

    def yearly_index(self, delivery: int) -> DataFrame:
        """The yearly index after a delivery: area-years with enough pillars."""
        rows = self.spark.read.parquet(f"{self.root}/index/delivery={delivery}").where("kept")
        return rows.select(*PANEL_KEYS, "integrity_index", *idx.PILLARS)

    def _classed(self, contracts: DataFrame) -> DataFrame:
        """Contracts with their classes and ``in_sector``, after which nothing reads their long texts."""
        classed = add_pillar_classes(add_sector_flags(contracts, self.codes, self.config), self.config)
        return classed.withColumn("in_sector", is_sector(classed))

    def _contributions(self, flagged: DataFrame) -> DataFrame:
        """What each classed contract adds to the sums of its area-year, on the stored bands."""
        bands = read_bands(self.spark.read.parquet(f"{self.root}/bands/delivery=0"), list(DECILES))
        return score_on_bands(flagged, bands).select(
            "contract_id", *VERSION, "country", F.col("buyer_city").alias("settlement_name"),
            F.col("tender_year").alias("year"), "in_sector",
            F.round(F.col("cri_integrity") * UNITS).cast("long").alias("units"), *CLASS_MEANS,
        )

    def _indexed(self, sums: DataFrame) -> DataFrame:
        """Index and pillars of each area-year from its sums; ``kept`` tells whether it has enough pillars."""
        means = {
            mean: safe_div(F.col(f"units_{c}"), F.col(f"count_{c}") * UNITS) for c, mean in CLASS_MEANS.items()
        }
        panel = sums.where("count_total > 0").withColumns(means).join(self.surveys, ["settlement_name", "year"], "left")
        scored = idx.pillar_scores(idx.with_pipe_int(panel)).withColumn("kept", idx.enough_pillars(self.config))
        filled = scored.fillna(0.0, subset=list(idx.PILLARS))
        index = weighted_mean([F.col(p) for p in idx.PILLARS], self.config.pillar_weights)
        return filled.select(*PANEL_KEYS, "count_total", "kept", index.alias("integrity_index"), *idx.PILLARS)


def _signed(contracts: DataFrame, sign: int) -> DataFrame:
    """The contribution of sector contracts to the sums, added (1) or withdrawn (-1)."""
    counted = {"count_total": F.lit(sign).cast("long")}
    for c in CLASS_MEANS:
        counted[f"count_{c}"] = (F.col(c) * sign).cast("long")
        counted[f"units_{c}"] = F.col(c) * F.col("units") * sign
    return contracts.where("in_sector").select(
        *PANEL_KEYS, *[v.alias(name) for name, v in counted.items()], F.lit(max(sign, 0)).cast("long").alias("n_delivered")
    )


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PANEL_KEYS).agg(*[F.sum(c).alias(c) for c in (*SUMS, "n_delivered")])


def _same(rows: DataFrame, other: str) -> Column:
    """Equal area-years; a missing name or year is a value of its own."""
    same = F.lit(True)
    for key in PANEL_KEYS:
        same = same & rows[key].eqNullSafe(F.col(f"{other}.{key}"))
    return same


def _compared(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """Index and contracts of each indexed area-year before and after a delivery."""
    none = F.lit(None).cast("double")
    zero = F.lit(0).cast("long")
    index = F.when(F.col("kept"), F.col("integrity_index"))
    sides = [
        before.select(*PANEL_KEYS, index.alias("index_before"), none.alias("index_after"),
                      F.col("count_total").alias("contracts_before"), zero.alias("contracts_after"),
                      zero.alias("n_delivered")),
        after.select(*PANEL_KEYS, none.alias("index_before"), index.alias("index_after"),
                     zero.alias("contracts_before"), F.col("count_total").alias("contracts_after"),
                     zero.alias("n_delivered")),
        changes.select(*PANEL_KEYS, none.alias("index_before"), none.alias("index_after"),
                       zero.alias("contracts_before"), zero.alias("contracts_after"), "n_delivered"),
    ]
    rows = sides[0].unionByName(sides[1]).unionByName(sides[2])
    compared = rows.groupBy(*PANEL_KEYS).agg(
        *[F.max(c).alias(c) for c in ("index_before", "index_after")],
        *[F.sum(c).alias(c) for c in ("contracts_before", "contracts_after", "n_delivered")],
    )
    return compared.where("index_before IS NOT NULL OR index_after IS NOT NULL")
