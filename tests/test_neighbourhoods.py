"""Clusters of employment and planning regions over squares in a row, whose neighbours are known."""

from __future__ import annotations

from itertools import combinations

import pytest

from comarca.operators.neighbourhoods import employment_hot_spots, planning_regions

SHAPE = "in1 string, geometry array<array<array<struct<x double, y double>>>>"
SIDE = 1000.0


def squares(spark, places):
    """One square for each code, at its column and row; those next to each other touch."""
    def ring(column, row):
        return [(SIDE * (column + a), SIDE * (row + b)) for a, b in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
    return spark.createDataFrame([(code, [[ring(*place)]]) for code, place in places.items()], SHAPE)


def test_hot_spots_have_the_probabilities_of_all_deals(spark):
    jobs = {"a": 90, "b": 100, "c": 95, "d": 5, "e": 0, "f": 0, "g": 7, "h": 30, "i": 60}
    places = {code: (at, 0) for at, code in enumerate("abcdefgh")} | {"i": (50, 50)}
    employment = spark.createDataFrame(
        [(code, n) for code, n in jobs.items() if n] + [("a", None), ("zz", 10**6)], "department_id string, employees long")
    rows = {row.in1: row for row in employment_hot_spots(squares(spark, places), employment, significant=0.1).collect()}
    assert set(rows) == set(jobs)
    mean = sum(jobs.values()) / len(jobs)
    for at, code in enumerate("abcdefgh"):
        near = [jobs[other] for other in "abcdefgh"[max(0, at - 1):at + 2] if other != code]
        deals = [sum(deal) for deal in combinations([n for other, n in jobs.items() if other != code], len(near))]
        high = sum(deal >= sum(near) for deal in deals) / len(deals)
        low = sum(deal <= sum(near) for deal in deals) / len(deals)
        row = rows[code]
        assert (row.employees, row.neighbours, row.neighbour_mean) == (jobs[code], len(near), sum(near) / len(near))
        assert abs(row.p_high - high) < 0.01 and abs(row.p_low - low) < 0.01
        spot = "hot" if jobs[code] > mean and high <= 0.1 else "desert" if jobs[code] < mean and low <= 0.1 else None
        assert row.spot == spot
    assert rows["b"].spot == "hot" and rows["e"].spot == "desert"
    assert tuple(rows["i"])[2:] == (0, None, None, None, None)


@pytest.mark.parametrize("minimum, expected", [
    (10, {"a": "a", "b": "a", "c": "c", "d": "d", "e": "d", "f": "d", "g": "g", "x": "x", "y": "x"}),
    (1000, dict.fromkeys("abcdefg", "a") | {"x": "x", "y": "x"}),
    (0, {code: code for code in "abcdefgxy"}),
])
def test_small_departments_join_their_smallest_neighbours(spark, minimum, expected):
    pupils = {"a": 4, "b": 9, "c": 12, "d": 8, "e": 1, "f": 5, "g": 30, "x": 2, "y": None}
    places = {code: (at, 0) for at, code in enumerate("abcdefg")} | {"x": (90, 0), "y": (91, 1)}
    departments = spark.createDataFrame(
        [(code, n, 0, 0) for code, n in pupils.items()] + [("zz", 5, 5, 5)],
        "department_id string, pop_kindergarten long, pop_primary long, pop_secondary long")
    found = planning_regions(squares(spark, places), departments, minimum).collect()
    assert {row.in1: row.region for row in found} == expected
    for row in found:
        members = [code for code, region in expected.items() if region == row.region]
        assert (row.pupils, row.region_departments) == (pupils[row.in1] or 0, len(members))
        assert row.region_pupils == sum(pupils[code] or 0 for code in members)
