"""Readers for export files: extended and basic play history, library documents, load history.

Exports arrive as JSON files (one array or one object per file, or JSON lines). Each reader is
given the declared schema and fails on malformed input instead of filling NULLs, so a
truncated file aborts its load before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import schemas

# File-name patterns of the export files in a dropped folder.
EXTENDED_GLOB = "Streaming_History*"
BASIC_GLOB = "StreamingHistory_music*"
LIBRARY_GLOB = "YourLibrary*"


def read_json_export(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                     multi_line: bool = True) -> DataFrame:
    """All matching JSON files of `folder` with `schema`; malformed input raises.

    A file holding one JSON array gives one row per element. Multi-line files are read
    whole by one task each, so parallelism is the file count.
    """
    reader = (spark.read.schema(schema)
              .option("multiLine", multi_line)
              .option("mode", "FAILFAST")
              .option("encoding", "UTF-8"))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(folder)


def fields_in_files(schema: T.StructType, fields: Mapping[str, str] | None = None) -> T.StructType:
    """`schema` under the names that files use; `fields` maps a column to its field."""
    fields = fields or {}
    return T.StructType([T.StructField(fields.get(f.name, f.name), f.dataType) for f in schema.fields])


def undeclared_fields(spark: SparkSession, folder: str, declared: T.StructType, glob: str | None,
                      multi_line: bool) -> list[T.StructField]:
    """Fields of the files that `declared` lacks; a field that is NULL throughout has no type and is left out."""
    reader = spark.read.option("multiLine", multi_line).option("encoding", "UTF-8").option("dropFieldIfAllNull", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return [f for f in reader.json(folder).schema.fields if f.name not in declared.names and f.name != "_corrupt_record"]


def read_extended_history(spark: SparkSession, folder: str, glob: str = EXTENDED_GLOB,
                          schema: T.StructType = schemas.RAW_PLAYS, fields: Mapping[str, str] | None = None,
                          multi_line: bool = True, keep_undeclared: bool = False) -> DataFrame:
    """Extended play history: audio and video exports alike.

    `fields` maps a column to the export's field where the two are named differently, as the
    identifier fields of many services are. A `schema` with more columns keeps further fields.
    With `keep_undeclared` all other fields are kept too; the files are read once more to find
    their names and types.
    """
    declared = fields_in_files(schema, fields)
    found = undeclared_fields(spark, folder, declared, glob, multi_line) if keep_undeclared else []
    rows = read_json_export(spark, folder, T.StructType(declared.fields + found), glob, multi_line)
    return rows.toDF(*schema.fieldNames(), *[f.name for f in found])


def read_basic_history(spark: SparkSession, folder: str, glob: str = BASIC_GLOB) -> DataFrame:
    return read_json_export(spark, folder, schemas.BASIC_PLAYS, glob)


def read_library(spark: SparkSession, folder: str, glob: str = LIBRARY_GLOB) -> DataFrame:
    """Saved-library documents, one per file (or per line)."""
    return read_json_export(spark, folder, schemas.LIBRARY_EXPORT, glob)


def has_input(df: DataFrame) -> bool:
    """Whether a file-based DataFrame has any input file (listing only, no data is read)."""
    return len(df.inputFiles()) > 0
