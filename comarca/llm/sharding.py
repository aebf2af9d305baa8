"""Spreading rows over shards by jump consistent hashing.

The key alone decides the shard: it starts in shard 0 and, as shards are
appended, jumps to a new one with exactly the chance that keeps shards equal.
Nothing is looked up, and growing from n to n + 1 shards moves only the rows
that go to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups per shard in which slots are numbered side by side.
SLOT_GROUPS = 4096
#: Jumps that every row takes; rows that need more (many shards) go on from there.
FIRST_JUMPS = 32


def _uniform(key: Column, step: Column) -> Column:
    """A number in (0, 1] that the key and the shard it jumps from determine."""
    return (F.shiftrightunsigned(F.xxhash64(key, step), 11).cast("double") + 1) / float(1 << 53)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key; all NULL keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        at = state["ahead"]
        further = F.struct(
            at.alias("shard"), F.floor((at + 1) / _uniform(key, at)).cast("bigint").alias("ahead")
        )
        return F.when(at < shards, further).otherwise(state)

    zero = F.lit(0).cast("bigint")
    start = F.struct(zero.alias("shard"), F.floor(1 / _uniform(key, zero)).cast("bigint").alias("ahead"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))), start, jump)
    if shards > FIRST_JUMPS:
        rest = F.aggregate(F.sequence(F.lit(FIRST_JUMPS), F.lit(shards)), state, jump)
        state = F.when(state["ahead"] < shards, rest).otherwise(state)
    return state["shard"].cast("int")


def expand_copies(rows: DataFrame, copies: str, number: str) -> DataFrame:
    """Each row as often as its ``copies`` says, numbered from 0; done in steps of bounded size."""
    step = 65_536
    return (
        rows.withColumn("_first", F.explode(F.sequence(F.lit(0), F.col(copies) - 1, F.lit(step))))
        .withColumn(
            number,
            F.explode(F.sequence("_first", F.least(F.col("_first") + step - 1, F.col(copies) - 1))),
        )
        .drop("_first")
    )


def place_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Every row with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is the shard the row would have if one more were appended. Rows that are
    equal in all columns are counted before they are shuffled and take
    neighbouring slots, so a key that holds much of the table costs one row per
    task. Columns must be comparable; those named like the three new ones, in
    any case, are replaced. An empty table stays empty.
    """
    own = [c for c in rows.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    # numbered names, so that no column of the table clashes with those added on the way
    names = [F.col(f"own{number}") for number in range(len(own))]
    held = dict(zip(own, names))[key]
    counted = (
        rows.select(*[F.col(f"`{c}`").alias(f"own{number}") for number, c in enumerate(own)])
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumns({
            "shard": jump_shard(held, shards),
            "grown_shard": jump_shard(held, shards + 1),
            "_group": F.pmod(F.xxhash64(*names), F.lit(SLOT_GROUPS)).cast("int"),
        })
    )
    before = (Window.unboundedPreceding, -1)
    groups = counted.groupBy("shard", "_group").agg(F.sum("_copies").alias("_rows"))
    groups = groups.select(
        "shard",
        "_group",
        F.coalesce(
            F.sum("_rows").over(Window.partitionBy("shard").orderBy("_group").rowsBetween(*before)), F.lit(0)
        ).alias("_start"),
    )
    within = Window.partitionBy("shard", "_group").orderBy(*names).rowsBetween(*before)
    numbered = counted.withColumn("_offset", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    return expand_copies(numbered.join(groups, ["shard", "_group"]), "_copies", "_copy").select(
        *[name.alias(c) for c, name in zip(own, names)],
        "shard",
        (F.col("_start") + F.col("_offset") + F.col("_copy")).alias("slot"),
        "grown_shard",
    )


def write_shards(rows: DataFrame, key: str, shards: int, path: str, files_per_shard: int = 1) -> None:
    """Write rows as Parquet below ``path``, one folder ``shard=N`` per shard."""
    placed = rows.withColumn("shard", jump_shard(F.col(f"`{key}`"), shards))
    spread = F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit("file")), F.lit(files_per_shard))
    placed.repartition("shard", spread).write.partitionBy("shard").mode("errorifexists").parquet(path)
