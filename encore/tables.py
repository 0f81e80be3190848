"""Reading the input tables of a folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import schemas

# Declared schema of each input table that has one.
DECLARED = {
    "plays_raw": schemas.RAW_PLAYS,
    "plays_update": schemas.RAW_PLAYS,
    "basic_plays": schemas.BASIC_PLAYS,
    "library_exports": schemas.LIBRARY_EXPORT,
    "load_history": schemas.LOAD_HISTORY,
    "track_attributes": schemas.TRACK_ATTRIBUTES,
    "column_contracts": schemas.COLUMN_CONTRACTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table `name` under `root` with its declared schema (columns selected by name)."""
    schema = schema or DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
