"""Rates, fits and shares over small made-up tables whose results are worked out by hand."""

from __future__ import annotations

from comarca.operators import datasets

EMPLOYMENT = "department_id string, activity_code long, gender string, employees long"


def departments(spark):
    """Two rows share a code, one has no inhabitants, one no population, one no facts and one no code."""
    rows = [("01", "A", 2000), ("02", "A", 500), ("02", "B", 1000), ("03", "A", 0), ("04", "B", None), ("05", "B", 100), (None, "B", 10)]
    return spark.createDataFrame(rows, "department_id string, province string, pop_total long")


def rates(spark):
    employment = [("01", 1, "x", 30), ("01", 1, "x", None), ("01", 2, "y", 10), ("02", 1, "x", 5), ("03", 1, "x", 9), ("04", 1, "x", 1)]
    employment += [("99", 1, "x", 1000), (None, 1, "x", 7)]
    schools = [("01", 1), ("01", 1), ("01", None), ("02", 2), ("04", 3), ("99", 4), (None, 5)]
    return datasets.per_capita_rates(
        departments(spark), spark.createDataFrame(employment, EMPLOYMENT),
        spark.createDataFrame(schools, "department_id string, school_id long"))


def test_rates_count_each_fact_once(spark):
    assert set(map(tuple, rates(spark).collect())) == {
        ("01", 2000, 40, 2, 20.0, 1.0), ("02", 500, 5, 1, 10.0, 2.0), ("02", 1000, 5, 1, 5.0, 1.0), ("03", 0, 9, None, None, None),
        ("04", None, 1, 1, None, None), ("05", 100, None, None, None, None), (None, 10, None, None, None, None)}


def test_the_highest_rates_are_ranked(spark):
    top = datasets.top_by_employment_rate(rates(spark), 2).collect()
    assert sorted(map(tuple, top)) == [(1, "01", 2000, 20.0), (2, "02", 500, 10.0)]


def test_a_line_is_fitted_to_known_rates(spark):
    points = [("01", 1.0, 5.0), ("02", 2.0, 7.0), ("03", 4.0, 11.0), ("04", None, 1.0), ("05", 3.0, None)]
    table = spark.createDataFrame(points, "department_id string, schools_per_1000 double, employees_per_1000 double")
    n, slope, intercept, r2 = datasets.rates_linear_fit(table).first()
    assert n == 3 and abs(slope - 2) + abs(intercept - 3) + abs(r2 - 1) < 1e-9
    places = spark.createDataFrame([("01", "A"), ("02", "A"), ("03", None)], "department_id string, province string")
    fits = {row.province: row for row in datasets.rates_linear_fit_by_province(table, places).collect()}
    assert fits["A"].n == 2 and abs(fits["A"].slope - 2) < 1e-9
    assert tuple(fits[None])[1:] == (1, None, None, None)
    assert tuple(datasets.rates_linear_fit(table.limit(0)).first()) == (0, None, None, None)


def test_shares_are_summed_over_all_activities_of_a_sector(spark):
    employment = [("01", 1, "Mujeres", 30), ("02", 1, "Varones", 10), ("01", 2, "Mujeres", 10), ("01", 2, "No informado", 50)]
    employment += [("01", 3, "Varones", 4), ("01", 4, "Mujeres", None), (None, 5, "Mujeres", 5), ("01", 77, "Mujeres", 900)]
    sectors = [(1, "SALUD"), (2, "SALUD"), (3, "MINAS"), (4, "PESCA"), (5, "ARTE Y JUEGOS"), (6, "SIN EMPLEO")]
    found = datasets.gender_share_by_sector(
        spark.createDataFrame(employment, EMPLOYMENT), spark.createDataFrame(sectors, "activity_code long, sector string"), width=8)
    assert sorted((r.position, r.sector, r.share, r.label) for r in found.collect()) == [
        (1, "ARTE Y JUEGOS", 1.0, "Arte Y\nJuegos"), (2, "SALUD", 0.4, "Salud"), (3, "MINAS", 0.0, "Minas"), (4, "PESCA", None, "Pesca")]
