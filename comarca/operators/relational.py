"""Ordering, ranking and joining helpers shared by reports and datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by(*keys) -> list[Column]:
    """Sort expressions with NULLs last in both directions.

    Each key is a column name (ascending) or a ``(name, ascending)`` pair.
    """
    out = []
    for key in keys:
        name, ascending = (key, True) if isinstance(key, str) else key
        out.append(F.asc_nulls_last(name) if ascending else F.desc_nulls_last(name))
    return out


def with_position(df: DataFrame, *keys, name: str = "position") -> DataFrame:
    """Number rows 1..n in the given order.

    Rows tied on every key are ordered by the remaining columns (ascending,
    NULLs last), so numbering is repeatable.  A single ordered window: use it
    on outputs whose size is bounded by the geography or the catalogue
    (departments, provinces, sectors), never on fact rows;
    :func:`with_fact_position` numbers those.
    """
    named = {k if isinstance(k, str) else k[0] for k in keys}
    rest = [c for c in df.columns if c not in named]
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by(*keys, *rest))))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of the keys."""
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    others = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return lhs.join(rhs, cond, how).select("_l.*", *others)


def rank_by_counts(df: DataFrame, partition: list[str], value: str, name: str = "rank") -> DataFrame:
    """``rank()`` of ``value`` descending within ``partition``, without one task per partition.

    Ties share a rank and the next rank skips (5, 5, 1 give 1, 1, 3); a NULL
    value ranks last.  Rows are first counted per (partition, value) with
    partial aggregation, the small count table is ranked by a running sum,
    and the ranks are joined back.  A province holding a third of all rows
    therefore costs one aggregated row per distinct value, not one task.
    """
    counts = df.groupBy(*partition, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(F.desc_nulls_last(value))
    before = F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = counts.select(*partition, value, (before + 1).cast("long").alias(name))
    return _null_safe_join(df, ranks, [*partition, value])


def expand_copies(df: DataFrame, copies: str, number: str, chunk: int = 65_536) -> DataFrame:
    """Each row as often as its ``copies`` says, numbered from 0.

    Long runs are cut into chunks that are spread over tasks before they are
    written out, so a single count of any size is no single task.
    """
    chunks = df.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col(copies) - 1, F.lit(chunk))))
    run = F.sequence("_from", F.least(F.col("_from") + (chunk - 1), F.col(copies) - 1))
    # a fixed number of partitions: adaptive execution would join the few, small chunks into one task
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(tasks, *[F.col(c) for c in chunks.columns]).withColumn(number, F.explode(run)).drop("_from")


def rank_counted(counted: DataFrame, partition: str, value: str, tie_keys: list[str], copies: str,
                 rank_name: str = "rank", position_name: str = "position") -> DataFrame:
    """Rank and number the rows that a table of counts stands for.

    Each input row stands for ``copies`` equal rows.  ``rank`` is that of
    ``value`` descending within ``partition``; positions 1..n follow
    ``partition`` ascending, ``value`` descending, then ``tie_keys`` ascending
    (NULLs last throughout).  Ranks and positions are running sums over the
    counts; the rows themselves are only written out at the end.
    """
    totals = counted.groupBy(partition).agg(F.sum(copies).alias("_total"))
    before = (Window.unboundedPreceding, -1)
    starts = totals.select(partition, F.coalesce(F.sum("_total").over(
        Window.orderBy(F.asc_nulls_last(partition)).rowsBetween(*before)), F.lit(0)).alias("_start"))
    by_value = Window.partitionBy(partition).orderBy(F.desc_nulls_last(value))
    by_row = by_value.orderBy(F.desc_nulls_last(value), *[F.asc_nulls_last(k) for k in tie_keys])
    ranked = counted.select(
        "*",
        (F.sum(copies).over(by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow))
         - F.sum(copies).over(Window.partitionBy(partition, value)) + 1).cast("long").alias(rank_name),
        F.coalesce(F.sum(copies).over(by_row.rowsBetween(*before)), F.lit(0)).alias("_within"),
    )
    rows = expand_copies(_null_safe_join(ranked, starts, [partition]), copies, "_copy")
    position = F.col("_start") + F.col("_within") + F.col("_copy") + 1
    return rows.withColumn(position_name, position.cast("int")).drop("_start", "_within", "_copy", copies)


def keep_ties_at_max(df: DataFrame, partition: list[str], value: str) -> DataFrame:
    """Keep every row whose ``value`` equals its partition's maximum; NULL values drop."""
    w = Window.partitionBy(*partition)
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("_max", F.max(value).over(w))
        .where(F.col(value) == F.col("_max"))
        .drop("_max")
    )
