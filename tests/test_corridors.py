"""Corridors of strong departments over squares whose neighbours are known."""

from __future__ import annotations

from comarca.operators.corridors import productive_corridors


def square(x, y, size):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    return [[(float(a), float(b)) for a, b in corners]]


def test_corridors(spark):
    km = 1000
    outlines = {
        "01": ([square(0, 0, 50 * km)], 100),
        "02": ([square(50 * km + 400, 0, 50 * km)], 100),  # just near enough to 01
        "03": ([square(0, 50 * km + 401, 50 * km)], 100),  # just too far from 01
        "04": ([square(500 * km, 0, km), square(101 * km, 51 * km, km)], 100),  # its second part lies off 02's corner
        "05": ([square(20 * km, 70 * km, km)], 100),  # wholly inside 03
        "06": ([square(100 * km + 400, 50 * km, km)], 100),  # touches 02 and 04 at corners
        "07": ([square(50 * km, 0, 400)], 1),  # weak, though between 01 and 02
        "08": ([square(900 * km, 0, km)], None),
    }
    point = "array<array<array<struct<x double, y double>>>>"
    projected = spark.createDataFrame([(code, shape) for code, (shape, _) in outlines.items()], f"in1 string, geometry {point}")
    employment = spark.createDataFrame(
        [(code, jobs) for code, (_, jobs) in outlines.items()] + [("99", 10**6)], "department_id string, employees long")
    found = sorted(map(tuple, productive_corridors(projected, employment).collect()))
    assert found == [("01", 100, "01", 4, 400), ("02", 100, "01", 4, 400), ("03", 100, "03", 2, 200),
                     ("04", 100, "01", 4, 400), ("05", 100, "03", 2, 200), ("06", 100, "01", 4, 400)]
    assert {row.corridor for row in productive_corridors(projected, employment, 401.0).collect()} == {"01"}
