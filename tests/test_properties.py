"""Properties that hold for any input: counts, areas, totals and independence from partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comarca import schemas
from comarca.operators import datasets, normalise, reports, spatial, topology
from comarca.tables import RegionalTables

from .oracle import rows_of_spark

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up flag spellings: set, padded, zero, empty, decimal and missing values.
FLAG = st.sampled_from(["1", " 1 ", "1\t", " 1", "0", "", "1.0", None])


@SLOW
@given(st.lists(st.tuples(FLAG, FLAG, FLAG, FLAG), min_size=1, max_size=30))
def test_one_level_row_per_set_flag(spark, rows):
    data = [(i, c, j, p, s) for i, (c, j, p, s) in enumerate(rows)]
    raw = spark.createDataFrame(data, "cueanexo long, comun string, nivel_inicial_jardin string, "
                                      "primario string, secundario string")

    def is_set(v):
        return v is not None and v.strip() == "1"

    expected = sum(is_set(j) + is_set(p) + is_set(s) for _, c, j, p, s in data if is_set(c))
    assert normalise.school_levels(raw).count() == expected


@SLOW
@given(st.sets(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=10))
def test_dissolve_preserves_area_on_a_tiling(spark, cells):
    rows = [(f"{x}{y}", [[[{"x": float(a), "y": float(b)} for a, b in
                          [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]]]]) for x, y in sorted(cells)]
    tiles = spark.createDataFrame(rows, "in1 string, geometry " + schemas.GEOMETRY.simpleString())
    outline = topology.dissolve(tiles, F.lit("all"))
    area = outline.select(spatial.planar_area(F.col("geometry")).alias("a")).first()["a"]
    assert area == len(cells)


def test_province_totals_sum_to_all_employment(spark, medium):
    t = RegionalTables(spark, medium)
    provinces = datasets.employment_by_province(t.departments, t.employment)
    total = t.employment.agg(F.sum("employees")).first()[0]
    assert provinces.agg(F.sum("employees")).first()[0] == total


@SLOW
@given(st.integers(1, 9))
def test_reports_do_not_depend_on_partitioning(spark, medium, parts):
    t = RegionalTables(spark, medium)
    employment = t.employment.repartition(parts)
    base = rows_of_spark(reports.leading_activity(t.departments, t.employment))
    assert rows_of_spark(reports.leading_activity(t.departments, employment)) == base
    ranking = reports.exporter_ranking(t.departments, employment)
    assert rows_of_spark(ranking) == rows_of_spark(reports.exporter_ranking(t.departments, t.employment))


def _segment_by_hand(rows, first_row=13):
    """Plain sequential segmentation of one sheet, to hold the sliced windows against."""
    kept = sorted((r, c1, c2) for r, c1, c2 in rows if r >= first_row and (c1 is not None or c2 is not None))
    marker, previous_is_marker, walked = None, False, []
    for r, c1, c2 in kept:
        is_marker = c1 is not None and c1.startswith("AREA")
        marker = r if is_marker else marker
        walked.append((r, c1, c2, marker, is_marker, previous_is_marker))
        previous_is_marker = is_marker
    totals = {}
    for r, c1, c2, m, is_marker, after in walked:
        if m is not None and not is_marker and not after and c1 is not None and c1.startswith("Total"):
            totals.setdefault(m, (r, c2))
    out = []
    for r, c1, c2, m, is_marker, after in walked:
        total_row, printed = totals.get(m, (None, None))
        if m is None:
            kind = "outside"
        elif is_marker:
            kind = "marker"
        elif after:
            kind = "header"
        elif r == total_row:
            kind = "total"
        elif total_row is None or r < total_row:
            kind = "detail"
        else:
            kind = "outside"
        out.append((r, m, kind, total_row, printed))
    return out


# Made-up census cells: markers, headers, ages, totals, notes and blanks in any order.
CELL = st.sampled_from([("AREA # 02007", "Comuna 7"), ("AREA # 06028", "Lanus"), ("Edad", "Personas"),
                        ("3", "10"), ("7", "5"), ("x", "2"), ("Total", "99"), ("Total", "n/a"),
                        ("Fuente: censo", None), (None, None)])


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3), CELL), min_size=1, max_size=40), st.integers(1, 6))
def test_census_slices_give_the_sequential_segmentation(spark, steps, slice_rows):
    import dataclasses

    from comarca.config import DEFAULTS
    from comarca.operators import census

    position, rows = 10, []
    for gap, (c1, c2) in steps:
        position += gap + 1
        rows.append((position, c1, c2))
    cells = spark.createDataFrame([("s.xlsx", r, c1, c2, None, None) for r, c1, c2 in rows],
                                  "source_file string, row_index long, c1 string, c2 string, c3 string, c4 string")
    sliced = dataclasses.replace(DEFAULTS, census_slice_rows=slice_rows)
    got = census.label_census_rows(cells, sliced).select("row_index", "marker_row", "kind", "total_row",
                                                         "printed_total_text")
    assert sorted(tuple(r) for r in got.collect()) == _segment_by_hand(rows)


def test_census_labels_do_not_depend_on_slice_size(spark, odd):
    import dataclasses

    from comarca.config import DEFAULTS
    from comarca.operators import census

    cells = RegionalTables(spark, odd).census_sheet
    whole = rows_of_spark(census.label_census_rows(cells))
    for slice_rows in (1, 97):
        sliced = dataclasses.replace(DEFAULTS, census_slice_rows=slice_rows)
        assert rows_of_spark(census.label_census_rows(cells, sliced)) == whole
