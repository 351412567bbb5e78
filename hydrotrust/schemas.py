"""Declared schemas of the input tables and of the index outputs.

Tables are always read with these schemas so that a file with extra, missing or
retyped columns fails loudly instead of silently changing a score.
"""

from __future__ import annotations

from pyspark.sql import types as T

TENDERS = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("buyer_city", T.StringType()),
        T.StructField("buyer_name", T.StringType()),
        T.StructField("bidder_name", T.StringType()),
        T.StructField("tender_title", T.StringType()),
        T.StructField("tender_cpvs", T.StringType()),
        T.StructField("tender_year", T.IntegerType()),
        T.StructField("tender_finalprice", T.DoubleType()),
        T.StructField("tender_recordedbidscount", T.IntegerType()),
        T.StructField("tender_publications_firstcallfortenderdate", T.TimestampNTZType()),
        T.StructField("tender_biddeadline", T.TimestampNTZType()),
        T.StructField("tender_publications_firstdcontractawarddate", T.TimestampNTZType()),
        T.StructField("tender_proceduretype", T.StringType()),
        T.StructField("tender_isawarded", T.BooleanType()),
    ]
)

TENDER_STRING_COLUMNS = tuple(f.name for f in TENDERS.fields if isinstance(f.dataType, T.StringType))

PIPE_LENGTHS = T.StructType(
    [
        T.StructField("settlement_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("pipelength", T.DoubleType()),
    ]
)

BRIBERY_SURVEYS = T.StructType(
    [
        T.StructField("settlement_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("bribes", T.IntegerType()),
    ]
)

CPV_CODES = T.StructType(
    [
        T.StructField("cpv_full", T.StringType()),
        T.StructField("cpv_desc", T.StringType()),
        T.StructField("cpv_short_8", T.StringType()),
        T.StructField("cpv_short_6", T.StringType()),
        T.StructField("cpv_short_4", T.StringType()),
        T.StructField("cpv_short_2", T.StringType()),
    ]
)

INDICATOR_VALUES = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

INDICATOR_WEIGHTS = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

TABLES = {
    "tenders": TENDERS,
    "pipe_lengths": PIPE_LENGTHS,
    "bribery_surveys": BRIBERY_SURVEYS,
    "cpv_codes": CPV_CODES,
    "indicator_values": INDICATOR_VALUES,
    "indicator_weights": INDICATOR_WEIGHTS,
}

AREA_INDEX = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("settlement_name", T.StringType()),
        T.StructField("integrity_index", T.DoubleType()),
        T.StructField("pillar_inv", T.DoubleType()),
        T.StructField("pillar_ops", T.DoubleType()),
        T.StructField("pillar_cui", T.DoubleType()),
    ]
)

YEARLY_INDEX = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("settlement_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("integrity_index", T.DoubleType()),
        T.StructField("pillar_inv", T.DoubleType()),
        T.StructField("pillar_ops", T.DoubleType()),
        T.StructField("pillar_cui", T.DoubleType()),
    ]
)
