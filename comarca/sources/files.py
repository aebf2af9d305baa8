"""Readers for delimited files and SQL over named DataFrames."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Timestamps in delimited files keep microseconds; Spark's default keeps milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_if_there(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, line_breaks: bool = False) -> DataFrame:
    """Read comma-separated files with a header.

    Pass a schema for anything holding codes: inference drops leading zeros.
    Without one, types are inferred, which costs an extra pass over the data.
    With ``line_breaks``, quoted fields may hold them; a file is then one task.
    A line that doesn't fit the schema stops the job.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("timestampFormat", TIMESTAMP_FORMAT)
    reader = reader.option("multiLine", line_breaks).option("mode", "FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL that names DataFrames as ``{name}``; nothing is registered globally."""
    return spark.sql(query, **frames)
