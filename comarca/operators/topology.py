"""Shared borders: snapping neighbours together and dissolving departments into provinces.

Both work on exploded vertices and edges, so the heavy steps are joins and
aggregations that Spark partitions by grid cell or by edge:

* Gap repair first adds to every edge the other features' vertices lying
  within a tolerance of it (T-junctions), then groups vertices of different
  features within the tolerance and gives each group one place.  Candidates come
  from equi-joins on grid cells of the tolerance's size, so a vertex only
  meets the vertices of its 3 x 3 neighbouring cells.  Vertices lie on a
  fixed lattice, so a cell holds a bounded number of distinct points per
  feature.
* Dissolving counts each undirected edge per group: edges shared by two
  departments of a province cancel, the outline edges remain.  Only the
  remaining edges of one province are chained into rings, by a small
  per-province Python helper.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_root
from .corridors import smallest_reachable
from .spatial import normalise_winding


def explode_points(outlines: DataFrame) -> DataFrame:
    """One row per vertex: ``in1, part, ring, idx, x, y``."""
    parts = outlines.select("in1", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("in1", "part", F.posexplode("rings").alias("ring", "points"))
    return rings.select("in1", "part", "ring", F.posexplode("points").alias("idx", "p")).select(
        "in1", "part", "ring", "idx", F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def assemble(points: DataFrame) -> DataFrame:
    """Rebuild ``in1, geometry`` from exploded vertices, keeping part, ring and point order."""
    rings = points.groupBy("in1", "part", "ring").agg(
        F.sort_array(F.collect_list(F.struct("idx", "x", "y"))).alias("pts"))
    rings = rings.select("in1", "part", "ring",
                         F.transform("pts", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("points"))
    parts = rings.groupBy("in1", "part").agg(F.sort_array(F.collect_list(F.struct("ring", "points"))).alias("rs"))
    parts = parts.select("in1", "part", F.transform("rs", lambda r: r["points"]).alias("rings"))
    features = parts.groupBy("in1").agg(F.sort_array(F.collect_list(F.struct("part", "rings"))).alias("ps"))
    return features.select("in1", F.transform("ps", lambda p: p["rings"]).alias("geometry"))


def _cells(tolerance: float):
    return F.floor(F.col("x") / tolerance).alias("cx"), F.floor(F.col("y") / tolerance).alias("cy")


def _neighbourhood():
    """The 3 x 3 cell offsets around a cell."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def insert_junctions(points: DataFrame, tolerance: float, cell_factor: int = 16) -> DataFrame:
    """Add to each edge the vertices of other features lying within ``tolerance`` of its interior.

    Where one department's border has a vertex that its neighbour's edge
    lacks (a T-junction), the neighbour gets that exact vertex, so both
    borders carry the same points.  Each edge is walked in steps of the
    cell (``cell_factor`` tolerances wide, so any cell size from one tolerance
    up keeps the 3 x 3 search exact) and meets the vertices of the cells
    around those steps, an equi-join on cells; nothing compares all edges
    with all vertices.
    """
    cell = tolerance * cell_factor
    in_ring = Window.partitionBy("in1", "part", "ring").orderBy("idx")
    edges = points.select("*", F.lead("x").over(in_ring).alias("bx"), F.lead("y").over(in_ring).alias("by")) \
        .where(F.col("bx").isNotNull())
    length = F.hypot(F.col("bx") - F.col("x"), F.col("by") - F.col("y"))
    steps = F.sequence(F.lit(0), F.ceil(length / cell).cast("int"))
    walked = edges.select(
        "in1", "part", "ring", "idx", F.col("x").alias("ax"), F.col("y").alias("ay"), "bx", "by",
        F.explode(steps).alias("k"), length.alias("len"))
    share = F.least(F.lit(1.0), F.col("k") * cell / F.greatest(F.col("len"), F.lit(1e-12)))
    at = walked.select("*", (F.col("ax") + (F.col("bx") - F.col("ax")) * share).alias("x"),
                       (F.col("ay") + (F.col("by") - F.col("ay")) * share).alias("y"))
    edge_cells = at.select("in1", "part", "ring", "idx", "ax", "ay", "bx", "by", *_cells(cell)).select(
        "in1", "part", "ring", "idx", "ax", "ay", "bx", "by",
        F.inline(F.transform(_neighbourhood(), lambda o: F.struct((F.col("cx") + o["dx"]).alias("cx"),
                                                                  (F.col("cy") + o["dy"]).alias("cy"))))).distinct()
    vertices = points.select(F.col("in1").alias("other"), "x", "y").distinct().select(
        "other", F.col("x").alias("vx"), F.col("y").alias("vy"), *_cells(cell))
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    t = ((F.col("vx") - F.col("ax")) * dx + (F.col("vy") - F.col("ay")) * dy) / (dx * dx + dy * dy)
    candidates = edge_cells.join(vertices, ["cx", "cy"]).where(F.col("other") != F.col("in1")).select(
        "in1", "part", "ring", "idx", "vx", "vy", "ax", "ay", "bx", "by", t.alias("t"))
    near = candidates.where(
        (F.col("t") > 0) & (F.col("t") < 1)
        & (F.hypot(F.col("ax") + F.col("t") * (F.col("bx") - F.col("ax")) - F.col("vx"),
                   F.col("ay") + F.col("t") * (F.col("by") - F.col("ay")) - F.col("vy")) <= F.lit(tolerance))
        & ~((F.col("vx") == F.col("ax")) & (F.col("vy") == F.col("ay")))
        & ~((F.col("vx") == F.col("bx")) & (F.col("vy") == F.col("by")))
    ).select("in1", "part", "ring", "idx", "t", F.col("vx").alias("x"), F.col("vy").alias("y")).distinct()
    merged = points.select("in1", "part", "ring", "idx", F.lit(0.0).alias("t"), "x", "y").unionByName(near)
    ordered = Window.partitionBy("in1", "part", "ring").orderBy("idx", "t")
    return merged.select("in1", "part", "ring", (F.row_number().over(ordered) - 1).alias("idx"), "x", "y")


def _near_places(points: DataFrame, tolerance: float) -> DataFrame:
    """(in1, other): each place with the nearest one that belongs to other features only, up to ``tolerance`` away.

    Places are structs of x and y.  Candidates come from an equi-join on grid
    cells of the tolerance's size.
    """
    places = points.groupBy("x", "y").agg(F.collect_set("in1").alias("owners")).select("*", *_cells(tolerance))
    near = places.select(
        F.struct("x", "y").alias("other"), F.col("owners").alias("others"),
        F.inline(F.transform(_neighbourhood(), lambda o: F.struct((F.col("cx") + o["dx"]).alias("cx"),
                                                                  (F.col("cy") + o["dy"]).alias("cy")))))
    apart = F.hypot(F.col("other.x") - F.col("x"), F.col("other.y") - F.col("y"))
    pairs = places.join(near, ["cx", "cy"]).where((apart <= tolerance) & ~F.arrays_overlap("owners", "others"))
    return pairs.groupBy(F.struct("x", "y").alias("in1")).agg(F.min_by("other", F.struct(apart, "other")).alias("other"))


def snap_points(points: DataFrame, tolerance: float) -> DataFrame:
    """Give vertices of different features that lie within ``tolerance`` of each other one common place.

    Each place is grouped with the nearest of another feature, and all that are
    linked in this way move to the smallest (x, then y) of them.  That is
    repeated until every pair of places so near belongs to one feature, whose
    detail it is.  Consecutive repeated points left by snapping are dropped.
    """
    shared_root(points.sparkSession)
    while True:
        links = _near_places(points, tolerance).checkpoint()
        if links.isEmpty():
            break
        nodes = links.select("in1").union(links.select("other")).distinct()
        moves = smallest_reachable(nodes, links).select("in1.x", "in1.y", F.col("corridor").alias("to"))
        points = points.join(moves, ["x", "y"], "left").select(
            "in1", "part", "ring", "idx", F.coalesce("to.x", "x").alias("x"), F.coalesce("to.y", "y").alias("y")).checkpoint()
    in_ring = Window.partitionBy("in1", "part", "ring").orderBy("idx")
    repeated = F.coalesce((F.lag("x").over(in_ring) == F.col("x")) & (F.lag("y").over(in_ring) == F.col("y")),
                          F.lit(False))
    return points.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated")


def snap_vertices(outlines: DataFrame, tolerance: float, split_edges: bool = True) -> DataFrame:
    """Make neighbouring borders coincide: add T-junction vertices, then snap vertices together.

    Both sides of a sliver map to the same smallest point, so shared borders
    coincide afterwards; rings stay closed.
    """
    points = explode_points(outlines)
    if split_edges:
        # Snapping reads the extended vertices twice; store them once in the
        # shared checkpoint folder instead of recomputing the edge walk.
        shared_root(outlines.sparkSession)
        points = insert_junctions(points, tolerance).checkpoint()
    return assemble(snap_points(points, tolerance))


def boundary_edges(outlines: DataFrame, group) -> DataFrame:
    """Edges left after cancelling those shared inside each group: ``group, ax, ay, bx, by``."""
    wound = outlines.select(group.alias("group"), normalise_winding(F.col("geometry")).alias("geometry"))
    rings = wound.select("group", F.explode(F.flatten("geometry")).alias("ring"))
    n = F.greatest(F.size("ring") - 1, F.lit(0))
    edges = rings.select("group", F.explode(F.zip_with(
        F.slice("ring", 1, n), F.slice("ring", 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("e"))
    edges = edges.where(~((F.col("e.a.x") == F.col("e.b.x")) & (F.col("e.a.y") == F.col("e.b.y"))))
    keyed = edges.select("group", F.least("e.a", "e.b").alias("lo"), F.greatest("e.a", "e.b").alias("hi"), "e")
    counted = keyed.groupBy("group", "lo", "hi").agg(F.count(F.lit(1)).alias("n"), F.first("e").alias("e"))
    return counted.where(F.col("n") % 2 == 1).select(
        "group", F.col("e.a.x").alias("ax"), F.col("e.a.y").alias("ay"),
        F.col("e.b.x").alias("bx"), F.col("e.b.y").alias("by"))


def _signed_area(ring):
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:])) / 2.0


def _inside(point, ring):
    x, y = point
    inside = False
    for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
        if (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0):
            inside = not inside
    return inside


def chain_rings(edges: pd.DataFrame) -> pd.DataFrame:
    """Chain one group's directed boundary edges into closed rings, holes under their outer ring.

    Returns rows ``group, part, ring, idx, x, y``; counterclockwise rings are
    outer rings, clockwise ones holes placed in the outer ring containing them.
    """
    group = edges["group"].iloc[0]
    nexts: dict = {}
    for ax, ay, bx, by in zip(edges["ax"], edges["ay"], edges["bx"], edges["by"]):
        nexts.setdefault((ax, ay), []).append((bx, by))
    rings = []
    while nexts:
        start = next(iter(nexts))
        ring, here = [start], start
        while True:
            targets = nexts.get(here)
            if not targets:
                break
            following = targets.pop()
            if not targets:
                del nexts[here]
            ring.append(following)
            here = following
            if here == start:
                break
        if ring[-1] != ring[0]:
            ring.append(ring[0])
        if len(ring) >= 4:
            rings.append(ring)
    outers = [r for r in rings if _signed_area(r) > 0]
    holes = [r for r in rings if _signed_area(r) <= 0]
    parts = [[r] for r in outers]
    for hole in holes:
        home = next((p for p in parts if _inside(hole[0], p[0])), None)
        if home is None:
            parts.append([hole])
        else:
            home.append(hole)
    rows = [(group, pi, ri, k, x, y)
            for pi, part in enumerate(parts) for ri, ring in enumerate(part) for k, (x, y) in enumerate(ring)]
    return pd.DataFrame(rows, columns=["group", "part", "ring", "idx", "x", "y"])


def dissolve(outlines: DataFrame, group) -> DataFrame:
    """One outline per group (e.g. province code): ``group, geometry``.

    Interior borders cancel exactly where neighbours share vertices, which
    :func:`snap_vertices` provides for dirty inputs.
    """
    edges = boundary_edges(outlines, group)
    schema = "group string, part int, ring int, idx int, x double, y double"
    points = edges.groupBy("group").applyInPandas(chain_rings, schema)
    return assemble(points.withColumnRenamed("group", "in1")).withColumnRenamed("in1", "group")
