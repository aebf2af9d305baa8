"""Geometry: areas, centroids, winding, projection, map values and province outlines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from comarca import schemas
from comarca.operators import spatial, topology
from comarca.plans import spatial as jobs


def _features(spark, rows):
    data = [(name, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in geom])
            for name, geom in rows]
    return spark.createDataFrame(data, "in1 string, geometry " + schemas.GEOMETRY.simpleString())


def _square(x0, y0, size, clockwise=False):
    ring = [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]
    return ring[::-1] if clockwise else ring


def test_area_and_centroid_with_hole(spark):
    geom = [[_square(0, 0, 4), _square(1, 1, 1, clockwise=True)]]
    row = spatial.centroids(_features(spark, [("A", geom)])).first()
    assert row["area"] == 15
    assert math.isclose(row["centroid_x"], 2.0333333, rel_tol=1e-6)
    assert math.isclose(row["centroid_y"], 2.0333333, rel_tol=1e-6)


def test_winding_is_normalised_without_moving_points(spark):
    geom = [[_square(0, 0, 4, clockwise=True), _square(1, 1, 1)]]
    out = spatial.outline_table(_features(spark, [("A", geom)])).first()
    outer, hole = out["geometry"][0]
    assert [(p["x"], p["y"]) for p in outer] == _square(0, 0, 4)
    assert [(p["x"], p["y"]) for p in hole] == _square(1, 1, 1, clockwise=True)
    assert out["srid"] == 4326


def test_projection_check_point(spark):
    row = spatial.reproject(_features(spark, [("P", [[[(-63, -35)]]])])).first()
    p = row["geometry"][0][0][0]
    assert abs(p["x"] - 4_500_000.00) < 0.01 and abs(p["y"] - 6_127_372.83) < 0.01
    assert row["srid"] == 5346


def test_continental_cut_is_strict(spark):
    rows = [("N", [[_square(0, -59.95, 0.1)]]), ("E", [[_square(0, -60.05, 0.1)]]), ("S", [[_square(0, -75.05, 0.1)]])]
    kept = [r["in1"] for r in spatial.continental(_features(spark, rows)).collect()]
    assert kept == ["N"]


def test_map_caps_and_no_data(spark):
    feats = spatial.reproject(_features(spark, [(k, [[_square(-63, -35, 0.1)]]) for k in ("a", "b", "c")]))
    rates = spark.createDataFrame([("a", 100), ("b", 50_000), ("c", None)], "department_id string, employees long")
    got = {r["in1"]: (r["employees"], r["colour_value"], r["no_data"])
           for r in spatial.map_dataset(feats, rates, "employees", 40_000).collect()}
    assert got == {"a": (100, 100, False), "b": (50_000, 40_000, False), "c": (None, None, True)}


def test_dissolve_two_squares_into_one_ring(spark):
    rows = [("01001", [[_square(0, 0, 1)]]), ("01002", [[_square(1, 0, 1)]])]
    out = topology.dissolve(_features(spark, rows), F.substring("in1", 1, 2)).first()
    assert len(out["geometry"]) == 1 and len(out["geometry"][0]) == 1
    ring = out["geometry"][0][0]
    assert len(ring) == 7 and ring[0] == ring[-1]
    assert spark.createDataFrame([(out["geometry"],)], "geometry " + schemas.GEOMETRY.simpleString()).select(
        spatial.planar_area(F.col("geometry"))).first()[0] == 2


def test_snapping_closes_a_sliver(spark):
    left = [[[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]]]
    right = [[[(1.001, 0), (2, 0), (2, 1), (1.001, 1), (1.001, 0)]]]
    snapped = topology.snap_vertices(_features(spark, [("a", left), ("b", right)]), 0.004)
    got = {r["in1"]: r["geometry"] for r in snapped.collect()}
    xs = {p["x"] for p in got["b"][0][0]}
    assert xs == {1.0, 2.0}
    assert [(p["x"], p["y"]) for p in got["a"][0][0]] == [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]


def test_jobs_over_the_tables(spark, medium):
    outlines = spark.read.parquet(f"{medium}/department_outlines.parquet")
    n = outlines.count()
    assert jobs.department_centroids(spark, medium).count() == n
    metrics = jobs.outline_metrics(spark, medium)
    assert metrics.select("in1").distinct().count() == n
    maps = jobs.employment_map(spark, medium)
    assert maps.count() == jobs.continental_departments(spark, medium).count()
    assert maps.where("no_data <> (employees IS NULL)").count() == 0
    areas = jobs.department_planar_areas(spark, medium).where("area_km2 <= 0").count()
    assert areas == 0


def test_t_junction_gets_the_neighbours_vertex(spark):
    big = [[[(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]]]
    upper = [[[(2, 1), (3, 1), (3, 2), (2, 2), (2, 1)]]]
    lower = [[[(2, 0), (3, 0), (3, 1), (2, 1), (2, 0)]]]
    snapped = {r["in1"]: r["geometry"] for r in topology.snap_vertices(
        _features(spark, [("big", big), ("upper", upper), ("lower", lower)]), 0.004).collect()}
    assert [(p["x"], p["y"]) for p in snapped["big"][0][0]] == [(0, 0), (2, 0), (2, 1), (2, 2), (0, 2), (0, 0)]
    outline = topology.dissolve(_features(spark, [(k, [[[(p["x"], p["y"]) for p in r] for r in part]
                                                        for part in g]) for k, g in snapped.items()]),
                                F.lit("all")).first()
    assert len(outline["geometry"]) == 1 and len(outline["geometry"][0]) == 1


def _signed(ring):
    return sum(a["x"] * b["y"] - b["x"] * a["y"] for a, b in zip(ring, ring[1:])) / 2.0


def _points(ring):
    return [(p["x"], p["y"]) for p in ring]


def test_outline_ingest_winds_rings_without_moving_points(spark, medium):
    raw = {r["in1"]: r["geometry"] for r in spark.read.parquet(f"{medium}/department_outlines.parquet").collect()}
    table = jobs.outline_ingest(spark, medium).collect()
    assert sorted(r["in1"] for r in table) == sorted(raw) and {r["srid"] for r in table} == {4326}
    for row in table:
        before = raw[row["in1"]]
        assert [len(part) for part in row["geometry"]] == [len(part) for part in before]
        for part, old_part in zip(row["geometry"], before):
            for k, (ring, old) in enumerate(zip(part, old_part)):
                assert _points(ring) in (_points(old), _points(old)[::-1])
                area = _signed(ring)
                assert area == 0 or (area > 0) == (k == 0)


def test_projected_outlines_keep_their_structure(spark, medium):
    kept = {r["in1"]: r["geometry"] for r in jobs.continental_departments(spark, medium).collect()}
    projected = jobs.reproject_outlines(spark, medium).collect()
    assert sorted(r["in1"] for r in projected) == sorted(kept) and {r["srid"] for r in projected} == {5346}
    for row in projected:
        shape = [[len(ring) for ring in part] for part in row["geometry"]]
        assert shape == [[len(ring) for ring in part] for part in kept[row["in1"]]]


def test_school_map_caps_and_flags(spark, medium):
    maps = jobs.school_map(spark, medium).collect()
    assert len(maps) == jobs.continental_departments(spark, medium).count()
    for r in maps:
        assert r["no_data"] == (r["schools"] is None)
        assert r["colour_value"] == (None if r["schools"] is None else min(r["schools"], 400))


def test_closing_gaps_only_moves_points_onto_input_vertices(spark, medium):
    raw = spark.read.parquet(f"{medium}/department_outlines.parquet").collect()
    vertices = {(p["x"], p["y"]) for r in raw for part in r["geometry"] for ring in part for p in ring}
    closed = jobs.close_boundary_gaps(spark, medium).collect()
    assert sorted(r["in1"] for r in closed) == sorted(r["in1"] for r in raw)
    for r in closed:
        for part in r["geometry"]:
            for ring in part:
                assert set(_points(ring)) <= vertices and _points(ring)[0] == _points(ring)[-1]


def test_a_chain_of_near_vertices_gets_one_place(spark):
    """The middle vertex is near both others, which are too far from each other."""
    def triangle(x, y, far):
        return [[[(x, y), (x + far, y), (x, y + far), (x, y)]]]
    rows = [("a", triangle(0, 0, -1)), ("b", triangle(0.003, 0, 1)), ("c", triangle(0.006, 0.001, 1.5))]
    snapped = topology.snap_vertices(_features(spark, rows), 0.004, split_edges=False).collect()
    assert {_points(row["geometry"][0][0])[0] for row in snapped} == {(0.0, 0.0)}


def test_no_gap_is_left_between_vertices_of_neighbours(spark, medium):
    places = {}
    for row in jobs.close_boundary_gaps(spark, medium).collect():
        for part in row["geometry"]:
            for ring in part:
                for place in _points(ring):
                    places.setdefault(place, set()).add(row["in1"])
    cells = {}
    for x, y in places:
        cells.setdefault((x // 0.004, y // 0.004), []).append((x, y))
    for (x, y), owners in places.items():
        for a in (-1, 0, 1):
            for b in (-1, 0, 1):
                for near in cells.get((x // 0.004 + a, y // 0.004 + b), ()):
                    apart = ((near[0] - x) ** 2 + (near[1] - y) ** 2) ** 0.5
                    assert near == (x, y) or apart > 0.004 or owners & places[near]
