"""Hard negatives against a search through all rows, on small made-up vectors."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from comarca.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, Label_2 string, score string"


def all_rows_searched(rows, positives, negatives, percent):
    """The same result by scoring every row for every anchor."""
    points = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            point = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            points[key] = min(points.get(key, point), point)
    found = set()
    for anchor, (label, point) in points.items():
        if anchor % 10 == 0:
            scores = {key: sum(a * b for a, b in zip(point, other)) for key, (_, other) in points.items()}
            order = sorted(points, key=lambda key: (-scores[key], key))
            for positive in [key for key in order if points[key][0] == label and key != anchor][:positives]:
                low, high = (share * scores[positive] for share in percent)
                near = [key for key in order if points[key][0] != label and low <= 100 * scores[key] <= high][:negatives]
                found |= {(anchor, positive, rank, key, scores[positive], scores[key]) for rank, key in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("size, zones, together", [(512, 4096, 256), (7, 3, 2)])
def test_negatives_equal_those_of_a_full_search(spark, monkeypatch, size, zones, together):
    """Clustered vectors, many equal ones, one label with a single row, and rows that take no part."""
    for name, value in (("BLOCK", size), ("ZONES", zones), ("TOGETHER", together)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = random.Random(8)
    centers = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    rows = [
        (key, [x + rng.gauss(0, 0.3) for x in centers[key % 4]], rng.choice([key % 4, rng.randrange(4)]), "x", None)
        for key in range(300)
    ]
    rows += [(key, centers[0], key % 3, "x", None) for key in range(300, 400)]
    rows += [(410, centers[1], 9, None, None), (420, None, 1, None, None), (430, centers[1], None, None, None), rows[3], rows[10]]
    rows += [(None, centers[1], 1, None, None), (440, [None] * 6, 1, None, None), (450, [math.nan] * 6, 1, None, None)]
    rows += [(460, [math.inf] * 6, 1, None, None), (20, centers[2], 7, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine_hard_negatives(table, lambda key: key % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == sorted(all_rows_searched(rows, 3, 4, (30, 90)))


def test_an_empty_table_has_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, lambda key: key % 10 == 0).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = [bytes(place) for place in hard_negatives.hilbert_places(cells, bits)]
    assert len(set(places)) == len(cells)
    order = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_for_every_vector_of_a_block():
    rng = np.random.default_rng(2)
    blocks, points = rng.integers(-300, 300, (20, 50, 8)), rng.integers(-300, 300, (30, 8))
    least, most = hard_negatives.score_bounds(points, blocks.min(axis=1), blocks.max(axis=1))
    scores = np.einsum("pd,bvd->pbv", points, blocks)
    assert (scores >= least[:, :, None]).all() and (scores <= most[:, :, None]).all()
