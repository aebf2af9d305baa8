"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then every node hands its smaller neighbours to
the smallest of them. Long chains shrink quickly, and the result is a star per
component around its smallest node. Links live in shared checkpoints; only
their number and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def cut(rows: DataFrame) -> DataFrame:
    """The rows as stored in the shared checkpoint folder, without their history."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``least``: the smallest b that a is linked to.

    The smallest values are joined on a wrapped key, so that both sides are
    dealt out anew and the links of a node with very many can be split.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.select("a", "b", F.struct("a").alias("_at")).join(
        least.select(F.struct("a").alias("_at"), "least"), "_at"
    )


def _hand_up(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours linked to the smallest of it and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = _with_smallest(both).where("b > a")
    return near.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _hand_down(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours linked to the smallest of these."""
    near = _with_smallest(links)
    passed = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return passed.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links``, whose two columns hold integers.

    ``component`` is the smallest node that can be reached. Direction, repeats
    and loops of links don't matter; nodes that are only linked to themselves
    and rows with a NULL are left out.
    """
    first, second = links.columns
    pairs = links.select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), F.isnull(first) | F.isnull(second)
    ).toDF("a", "b", "gap")
    links = cut(pairs.where("a > b and not gap").select("a", "b").distinct())
    seen = None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = cut(_hand_down(_hand_up(links)))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
