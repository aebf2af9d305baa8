"""Keeping the latest version of keyed rows, and merging new versions in.

Registers and statistical releases republish rows.  The current table keeps,
per key, the row with the latest timestamp.  ``max_by`` is a partial
aggregate, so each task keeps one candidate per key before the shuffle: a
key with very many versions costs one row per task, never one group in
memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.files import read_if_there


def _never() -> F.Column:
    """Orders below every real timestamp, so a missing timestamp loses to any value."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def latest_per_key(df: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """One row per distinct key: the row with the latest ``stamp`` (NULL loses).

    Among different rows sharing the latest stamp one wins arbitrarily.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.coalesce(F.col(stamp), _never())).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_latest(current: DataFrame, incoming: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by key: the newer stamp wins, ties keep either."""
    return latest_per_key(current.unionByName(incoming), keys, stamp)


def upsert_versioned(spark, path: str, incoming: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``path`` and return the new current version."""
    return next_version(spark, path, lambda current: (
        latest_per_key(incoming, keys, stamp) if current is None else merge_latest(current, incoming, keys, stamp)))


def next_version(spark, path: str, merged: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Write what ``merged`` makes of the current version of the table at ``path`` (None at first) as the next.

    Every version has a folder of its own and becomes current only when its
    write has finished and it is entered in the list of versions.  Readers of an
    older version are never disturbed, and a merge that stops half-way leaves
    the previous version current.
    """
    versions = read_if_there(spark, f"{path}/versions", "version long, name string")
    latest = versions.orderBy(F.desc("version")).first() if versions is not None else None
    number = latest.version + 1 if latest else 1
    name = f"version-{number}-{uuid.uuid4().hex[:8]}"
    merged(spark.read.parquet(f"{path}/{latest.name}") if latest else None).write.parquet(f"{path}/{name}")
    spark.createDataFrame([(number, name)], "version long, name string").coalesce(1).write.mode("append").parquet(
        f"{path}/versions")
    return spark.read.parquet(f"{path}/{name}")


def validity_periods(rows: DataFrame, key: str, stamp: str) -> DataFrame:
    """Every different row with ``version``, ``valid_from`` and ``valid_to`` in place of ``stamp``.

    Versions number the different stamps of a key from 1, earliest first, and
    last until the next one; a missing stamp comes before all others.  Rows that
    share key and stamp are all kept.  Only the stamps are put in order; the
    rows meet their period by key and stamp.
    """
    others = [c for c in rows.columns if c not in (key, stamp)]
    rows = rows.distinct()
    in_order = Window.partitionBy(key).orderBy(F.col(stamp).asc_nulls_first())
    periods = rows.select(key, stamp).distinct().select(
        F.col(key).alias("_key"), F.col(stamp).alias("valid_from"), F.lead(stamp).over(in_order).alias("valid_to"),
        F.row_number().over(in_order).alias("version"))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(stamp).eqNullSafe(F.col("valid_from"))
    return rows.join(periods, same).select(key, "version", "valid_from", "valid_to", *others)


def extend_history(spark, path: str, incoming: DataFrame, key: str, stamp: str) -> DataFrame:
    """Add rows to the history table at ``path`` and return it whole.

    Rows may come late, in any order or again: the periods are those of all
    rows ever added.
    """
    def merged(history: DataFrame | None) -> DataFrame:
        if history is None:
            return validity_periods(incoming, key, stamp)
        held = history.withColumnRenamed("valid_from", stamp).select(*incoming.columns)
        return validity_periods(held.unionByName(incoming), key, stamp)

    return next_version(spark, path, merged)
