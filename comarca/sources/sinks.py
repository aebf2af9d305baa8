"""Sinks for normalised tables and printed reports.

Tables are written as Parquet and read back, which both replaces the old
output and cuts the lineage for the jobs that read them next.  Reports are
written as CSV parts, sorted by their ``position`` column under display
headings, for people to open; the typed report stays a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import TIMESTAMP_FORMAT


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_report(df: DataFrame, path: str, headings: dict[str, str] | None = None,
                 order: str = "position", single_file: bool = True) -> None:
    """Replace the report at ``path``: CSV with a header, rows in ``order``.

    Reports bounded by the geography (one row per department or province)
    are printed as one file.  With ``single_file=False`` (reports over fact
    rows) range partitioning on ``order`` writes parts in report order, so
    reading the part files by name gives the rows in order.  ``headings``
    renames columns for display; columns not named keep their names.
    """
    headings = headings or {}
    columns = [c for c in df.columns if c != order]
    shown = df.select(*[F.col(c).alias(headings.get(c, c)) for c in columns], F.col(order))
    laid_out = shown.coalesce(1) if single_file else shown.repartitionByRange(order)
    (
        laid_out.sortWithinPartitions(order).drop(order)
        .write.mode("overwrite").option("header", True).option("escape", '"')
        .option("timestampFormat", TIMESTAMP_FORMAT).csv(path)
    )
