"""Productive corridors: neighbouring departments that each employ more than the average one.

Works on the outlines of the strong departments, a table bounded by the
geography.  Outlines meet segment by segment inside the cells of a grid, so no
department is compared with one far away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root
from .reports import employees_by_department
from .spatial import ring_pairs

# Side of the grid cells in metres; any size above the tolerance gives the same neighbours.
CELL = 20_000.0


def _outline_segments(features: DataFrame) -> DataFrame:
    """(in1, a, b): the straight stretches of every ring."""
    rings = features.select("in1", F.explode(F.flatten("geometry")).alias("ring"))
    return rings.select("in1", F.inline(ring_pairs(F.col("ring"), lambda a, b: F.struct(a.alias("a"), b.alias("b")))))


def _cells(low: Column, high: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / CELL), F.floor(high / CELL)))


def _turn(a: str, b: str, p: str) -> Column:
    """Positive if ``p`` lies left of the line from ``a`` to ``b``, negative if right."""
    x, y = F.col(f"{a}.x"), F.col(f"{a}.y")
    return (F.col(f"{b}.x") - x) * (F.col(f"{p}.y") - y) - (F.col(f"{b}.y") - y) * (F.col(f"{p}.x") - x)


def _distance(p: str, a: str, b: str) -> Column:
    """From point ``p`` to the stretch from ``a`` to ``b``."""
    dx, dy = F.col(f"{b}.x") - F.col(f"{a}.x"), F.col(f"{b}.y") - F.col(f"{a}.y")
    px, py = F.col(f"{p}.x") - F.col(f"{a}.x"), F.col(f"{p}.y") - F.col(f"{a}.y")
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0))))
    return F.hypot(px - along * dx, py - along * dy)


def neighbours(features: DataFrame, tolerance: float) -> DataFrame:
    """(in1, other): features whose areas are at most ``tolerance`` apart, each pair once or in both orders."""
    segments = _outline_segments(features)
    half = tolerance / 2
    celled = segments.select(
        "*", _cells(F.least("a.x", "b.x") - half, F.greatest("a.x", "b.x") + half).alias("column")).select(
        "*", _cells(F.least("a.y", "b.y") - half, F.greatest("a.y", "b.y") + half).alias("row"))
    others = celled.select(F.col("in1").alias("other"), F.col("a").alias("c"), F.col("b").alias("d"), "column", "row")
    crossing = (_turn("a", "b", "c") * _turn("a", "b", "d") < 0) & (_turn("c", "d", "a") * _turn("c", "d", "b") < 0)
    apart = F.least(_distance("a", "c", "d"), _distance("b", "c", "d"), _distance("c", "a", "b"), _distance("d", "a", "b"))
    close = celled.join(others, ["column", "row"]).where((F.col("in1") < F.col("other")) & (crossing | (apart <= tolerance)))

    # an area wholly inside another: a ray from one of its points leaves the other's outline an odd number of times
    points = features.select("in1", F.posexplode(F.transform("geometry", lambda part: part[0][0])).alias("part", "p"))
    points = points.select("*", F.floor(F.col("p.y") / CELL).alias("row"))
    rows = segments.select(F.col("in1").alias("other"), "a", "b", _cells(F.least("a.y", "b.y"), F.greatest("a.y", "b.y")).alias("row"))
    reach = F.col("a.x") + F.try_divide(
        (F.col("p.y") - F.col("a.y")) * (F.col("b.x") - F.col("a.x")), F.col("b.y") - F.col("a.y"))
    met = points.join(rows, "row").where(
        (F.col("in1") != F.col("other")) & ((F.col("a.y") > F.col("p.y")) != (F.col("b.y") > F.col("p.y")))
        & (F.col("p.x") < reach))
    inside = met.groupBy("in1", "part", "other").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") % 2 == 1)
    return close.select("in1", "other").union(inside.select("in1", "other")).distinct()


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(in1, corridor): the smallest node that each node can reach.

    Every step takes the smallest corridor among the neighbours, then that
    one's own corridor, so long chains shrink quickly.
    """
    both = links.union(links.select("other", "in1")).union(nodes.select("in1", "in1")).toDF("in1", "other").distinct().checkpoint()
    found = nodes.select("in1", F.col("in1").alias("corridor"))
    while True:
        of = found.toDF("other", "corridor")
        near = both.join(of, "other").groupBy("in1").agg(F.min("corridor").alias("via"))
        further = near.join(found.toDF("via", "corridor"), "via").select("in1", F.least("via", "corridor").alias("corridor"))
        further = further.checkpoint()
        if further.join(found, ["in1", "corridor"], "left_anti").isEmpty():
            return further
        found = further


def productive_corridors(projected: DataFrame, employment: DataFrame, tolerance: float = 400.0) -> DataFrame:
    """The departments with more employees than the mean one, with the corridor they belong to.

    ``projected`` has the outlines in metres.  Two strong departments are
    neighbours if their areas are at most ``tolerance`` metres apart; a
    corridor is all that can be reached through neighbours, named by its
    smallest code.
    """
    shared_root(projected.sparkSession)
    totals = employees_by_department(employment).withColumnRenamed("department_id", "in1")
    staffed = projected.select("in1", "geometry").join(totals, "in1", "left").na.fill(0, ["employees"])
    mean = F.avg("employees").over(Window.partitionBy())  # over one row per department
    strong = staffed.withColumn("mean", mean).where(F.col("employees") > F.col("mean")).drop("mean").checkpoint()
    groups = smallest_reachable(strong.select("in1"), neighbours(strong, tolerance))
    corridor = Window.partitionBy("corridor")
    return strong.select("in1", "employees").join(groups, "in1").select(
        "in1", "employees", "corridor", F.count(F.lit(1)).over(corridor).alias("corridor_departments"),
        F.sum("employees").over(corridor).alias("corridor_employees"))
