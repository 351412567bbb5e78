"""Declared-schema scans of the project tables, stored as Parquet or as CSV.

Every job takes the place of its input tables: a folder of Parquet tables by its
path, or :class:`CsvTables` for a folder of CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrotrust import schemas
from hydrotrust.functions.arith import scrub_non_finite
from hydrotrust.sources.csv import read_contracts_csv, read_lookup_csv, read_table_csv


@dataclass(frozen=True)
class CsvTables:
    """A folder with one CSV file, or folder of CSV files, named ``<table>.csv`` per table.

    Values are taken as they are.  With ``na_cells``, as in exports from
    statistics programs, cells that are empty or say ``NA`` are missing and outer
    white space goes.
    """

    folder: str
    na_cells: bool = False

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.csv"


#: Where a job reads its tables.
Tables = str | CsvTables


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(found: list[str], schema: T.StructType, name: str) -> None:
    """Fail if a table lacks a declared column, which a scan would otherwise fill with NULLs."""
    if missing := [c for c in schema.fieldNames() if c not in found]:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")


def finite_numbers(df: DataFrame) -> DataFrame:
    """NaN and infinite values become NULL, so that one of them can't spoil a sum, a mean or a model."""
    return df.withColumns({f.name: scrub_non_finite(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.DoubleType)})


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema, columns matched by name, values as they are."""
    schema = schemas.TABLES[name]
    if isinstance(tables, CsvTables) and tables.na_cells:
        contracts = name == "tenders"
        return read_contracts_csv(spark, tables.path(name)) if contracts else read_lookup_csv(spark, tables.path(name), schema)
    if isinstance(tables, CsvTables):
        return read_table_csv(spark, tables.path(name), schema)
    path = table_path(tables, name)
    require_columns(spark.read.parquet(path).columns, schema, name)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_lookup(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Scan a lookup table; NaN and infinite values are missing."""
    return finite_numbers(read_table(spark, tables, name))
