"""Generic cleaning steps for tables whose columns are known only by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_positions(df: DataFrame, positions) -> DataFrame:
    """Columns picked and ordered by 0-based position (a list or a ``slice``)."""
    names = df.columns
    chosen = names[positions] if isinstance(positions, slice) else [names[i] for i in positions]
    return df.select(*[F.col(f"`{name}`") for name in chosen])


def rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Every column renamed, in order."""
    return df.toDF(*names)


def drop_blank_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every one of ``columns`` is NULL are dropped."""
    return df.dropna(how="all", subset=columns)
