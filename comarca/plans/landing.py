"""From the files as published to the typed raw tables that every other job reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources.files import scan_csv
from ..sources.shapefiles import read_polygon_layers
from ..sources.sinks import write_table
from ..sources.workbooks import as_columns, read_workbooks, with_header
from ..tables import RegionalTables

#: Rows above the header of a register workbook.
REGISTER_PREAMBLE = 6


def _typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns, in the order of ``schema``, under its names and types; a value that doesn't fit stops the job."""
    return rows.toDF(*schema.names).select(*[F.col(f.name).cast(f.dataType) for f in schema])


def land_source_files(spark: SparkSession, output: str, *, register: str, census: str, employment: str,
                      activities: str, outlines: str, encoding: str = "utf-8",
                      employment_line_breaks: bool = False) -> RegionalTables:
    """Land the published files as the five raw tables below ``output`` and return them.

    ``register`` and ``census`` are folders of workbooks, ``employment`` and
    ``activities`` comma-separated files, ``outlines`` a folder of polygon
    layers.  Employment is stored by year, so that a job on one year reads only
    that one.  Its files are split between tasks however large they are, unless
    ``employment_line_breaks`` says that quoted fields hold line breaks.  A missing or unreadable file stops the job with its name.
    """
    lines = as_columns(with_header(read_workbooks(spark, register), REGISTER_PREAMBLE), len(schemas.SCHOOL_REGISTER))
    cells = as_columns(read_workbooks(spark, census), 5)
    polygons = read_polygon_layers(spark, outlines, 4326, schemas.DEPARTMENT_OUTLINES.names[:-1], encoding)
    tables = {
        "school_register": _typed(lines.drop("source_file", "row_index"), schemas.SCHOOL_REGISTER),
        "census_sheet": _typed(cells, schemas.CENSUS_SHEET),
        "employment_records": scan_csv(spark, employment, schemas.EMPLOYMENT_RECORDS, line_breaks=employment_line_breaks),
        "activity_catalogue": scan_csv(spark, activities, schemas.ACTIVITY_CATALOGUE, line_breaks=True),
        "department_outlines": polygons.drop("srid"),
    }
    for name, table in tables.items():
        write_table(table, f"{output.rstrip('/')}/{name}.parquet", ["anio"] if name == "employment_records" else None)
    return RegionalTables(spark, output)


def column_totals(tables: RegionalTables) -> DataFrame:
    """Per column of the raw tables: rows, filled values and their total, to compare two landings.

    The total sums numbers, text lengths, timestamps in microseconds and the
    points of geometries.  Each table is read once.
    """
    def profile(name: str) -> DataFrame:
        table = tables.raw(name)
        columns = []
        for field in table.schema:
            value, kind = F.col(field.name), field.dataType
            if isinstance(kind, T.StringType):
                value = F.when(F.trim(value) != "", value)
                size = F.length(F.rtrim(value))
            elif isinstance(kind, T.TimestampType):
                size = F.unix_micros(value)
            elif isinstance(kind, T.ArrayType):
                size = F.size(F.flatten(F.flatten(value)))
            else:
                size = value
            columns.append(F.struct(
                F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(value).alias("filled"),
                F.when(F.count(value) > 0, F.sum(size.cast("decimal(28,0)"))).cast("decimal(38,0)").alias("total")))
        return table.agg(F.array(*columns).alias("found")).select(F.lit(name).alias("table_name"), F.inline("found"))

    return reduce(DataFrame.unionByName, map(profile, schemas.RAW))
