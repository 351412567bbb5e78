"""CSV sources and sinks: contract and lookup files, and the published index tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotrust import schemas
from hydrotrust.functions.text import WHITESPACE

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "nullValue": "NA",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "FAILFAST",
}

# A dialect in which every value comes back as it was: text is quoted where it must be, also the
# empty text, so that only a missing value is an empty cell and ``NA`` is ordinary text.
TABLE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

#: Stands for a missing value while a table is read; no text consists of this character alone.
NO_TEXT = "\u0000"

BYTE_ORDER_MARK = "﻿"


def _strip_text(df: DataFrame) -> DataFrame:
    """Trim outer white space and a leading byte-order mark from text columns."""
    strip = WHITESPACE + BYTE_ORDER_MARK
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            trimmed = F.btrim(F.col(f.name), F.lit(strip))
            out[f.name] = F.when(trimmed != "", trimmed)
    return df.withColumns(out) if out else df


def read_contracts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a contracts CSV by header name: all cells as text, then cast by name.

    Spark applies a CSV schema by position, so the file is read as strings under
    its own header and each declared column is selected and cast by name;
    extra columns are ignored and a missing one fails.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    raw = _strip_text(raw)
    cols = []
    for f in schemas.TENDERS.fields:
        if f.name not in raw.columns:
            raise ValueError(f"contracts file lacks column {f.name}")
        cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a small lookup CSV with a declared schema (pipe lengths, surveys, codes).

    Text cells lose outer white space and a leading byte-order mark, which some
    spreadsheet exports put before the first header name.
    """
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    return _strip_text(df)


def write_table_csv(table: DataFrame, path: str) -> None:
    """Write a table as a CSV folder from which :func:`read_table_csv` gets every value back."""
    table.write.mode("overwrite").options(**TABLE_OPTIONS).csv(path)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table by the names in its header, whatever their order; extra columns are ignored.

    An unquoted empty cell is NULL; any other text stays as it is.  Cells may
    span lines, so a file is read by one task: store a large table as many files.
    """
    # Spark takes any text equal to the null value for a missing one, so it must differ from the empty text.
    options = {**TABLE_OPTIONS, "emptyValue": "", "nullValue": NO_TEXT, "mode": "FAILFAST"}
    raw = spark.read.options(**options).csv(path)
    names = {c.strip(BYTE_ORDER_MARK): c for c in raw.columns}
    if missing := [c for c in schema.fieldNames() if c not in names]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.col(f"`{names[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def write_index_csv(index: DataFrame, path: str) -> None:
    """Write an index table as a CSV folder with a header; NULL is written as NA."""
    index.write.mode("overwrite").options(header="true", nullValue="NA", emptyValue="").csv(path)


def read_index_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an index table written by :func:`write_index_csv`.

    A name or country spelled ``NA`` can't be told from a missing one.
    """
    return spark.read.options(header="true", multiLine="true", nullValue="NA").schema(schema).csv(path)
