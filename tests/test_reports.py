"""Reports over small made-up tables whose results were worked out by hand.

The tables hold what makes joins go wrong: a department listed twice, one
without a province, one without a code, unknown codes, ties and NULL figures.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from comarca import schemas
from comarca.operators import datasets, normalise, quality, reports
from comarca.operators.relational import rank_by_counts, rank_counted

DEPARTMENTS = [
    ("01001", "Alfa", "P", 10, 20, 30, 100),
    ("01002", "Beta", "P", 1, 2, 3, 10),
    ("02001", "Gama", "Q", 5, 5, 5, 50),
    ("02001", "Gama", "Q", 5, 5, 5, 50),
    ("03001", "Delta", None, 7, 7, 7, 70),
    (None, "Nada", "P", 0, 0, 0, 0),
]
EMPLOYMENT = [
    (11101, "01001", "Mujeres", 10, 1, 5),
    (11101, "01001", "Varones", 20, 1, 0),
    (22200, "01001", "Mujeres", 30, 1, None),
    (11101, "01002", "Mujeres", 5, 1, 5),
    (11101, "02001", "Mujeres", 7, 1, 1),
    (11101, "99999", "Mujeres", 9, 1, 2),
    (11101, None, "Mujeres", 4, 1, 3),
    (11101, "03001", "Varones", None, 1, 8),
]
SCHOOLS = [(1, "01001"), (1, "01001"), (2, "01001"), (3, "99999"), (4, None), (None, "01002"), (5, "02001")]
LEVELS = [(1, "Jardin"), (1, "Primaria"), (2, "Primaria"), (5, "Secundaria")]


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(DEPARTMENTS, schemas.DEPARTMENTS),
        spark.createDataFrame(EMPLOYMENT, schemas.EMPLOYMENT),
        spark.createDataFrame([(school, code, "name", "Estatal") for school, code in SCHOOLS], schemas.SCHOOLS),
        spark.createDataFrame(LEVELS, schemas.SCHOOL_LEVELS),
    )


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_school_supply(tables):
    departments, _, schools, levels = tables
    assert rows(reports.school_supply(departments, schools, levels)) == Counter([
        ("P", "Alfa", 2, 10, 3, 20, 0, 30, 1), ("P", "Beta", 0, 1, 0, 2, 0, 3, 2), ("P", "Nada", 0, 0, 0, 0, 0, 0, 3),
        ("Q", "Gama", 0, 5, 0, 5, 2, 5, 4), (None, "Delta", 0, 7, 0, 7, 0, 7, 5)])


def test_employment_report(tables):
    assert rows(reports.employment_report(*tables[:2])) == Counter([
        ("P", "Alfa", 60, 1), ("P", "Beta", 5, 2), ("P", "Nada", None, 3), ("Q", "Gama", 14, 4), (None, "Delta", None, 5)])


def test_exporters_by_gender(tables):
    departments, employment, schools, _ = tables
    found = reports.exporters_by_gender(schools, departments, employment)
    assert rows(found.drop("position")) == Counter([
        ("01001", "P", "Alfa", 5, 3, 100), ("02001", "Q", "Gama", 1, 2, 50), ("99999", None, None, 2, 1, None),
        (None, None, None, None, 1, None), ("01002", "P", "Beta", 5, 0, 10)])
    assert [row.department_id for row in found.orderBy("position").collect()] == ["01001", "02001", "99999", None, "01002"]


def test_leading_activity_and_its_steps(tables):
    departments, employment = tables[:2]
    totals = [("01001", "P", 60), ("01002", "P", 5), ("02001", "Q", 14), ("03001", None, None)]
    assert rows(reports.department_employment_totals(departments, employment)) == Counter(totals)
    assert rows(reports.province_mean_employment(departments, employment)) == Counter([("P", 65, 2, 32.5), ("Q", 14, 1, 14.0)])
    assert rows(reports.departments_above_province_mean(departments, employment)) == Counter([("01001", "P", 60)])
    assert rows(reports.leading_activity(departments, employment)) == Counter([("P", "Alfa", "011", 30), ("P", "Alfa", "022", 30)])
    ranks = rank_by_counts(reports.department_employment_totals(departments, employment), ["province"], "total_employees", "r")
    assert sorted((row.department_id, row.r) for row in ranks.collect()) == [("01001", 1), ("01002", 2), ("02001", 1), ("03001", 1)]


def test_leading_activity_gives_every_department_row_of_a_code(spark):
    """One code in two provinces, another listed twice in one."""
    places = [("A", "P"), ("A", "Q"), ("B", "P"), ("C", "Q"), ("R", "S"), ("R", "S"), ("T", "S")]
    departments = spark.createDataFrame([(code, code.lower(), province, 0, 0, 0, 0) for code, province in places], schemas.DEPARTMENTS)
    employment = spark.createDataFrame([(11101, "A", "x", 50, 1, 0), (22200, "R", "x", 10, 1, 0)], schemas.EMPLOYMENT)
    assert rows(reports.leading_activity(departments, employment)) == Counter(
        {("P", "a", "011", 50): 1, ("Q", "a", "011", 50): 1, ("S", "r", "022", 10): 2})


def test_exporter_ranking(tables):
    found = reports.exporter_ranking(*tables[:2])
    assert rows(found.drop("position")) == Counter({
        ("P", "Alfa", 5, 1): 1, ("P", "Beta", 5, 1): 1, ("Q", "Gama", 1, 1): 2, (None, "Delta", 8, 1): 1})
    assert [row.province for row in found.orderBy("position").collect()] == ["P", "P", "Q", "Q", None]
    assert rows(reports.exporter_ranking(*tables[:2], min_exporters=5, numbered=False)) == Counter([(None, "Delta", 8, 1)])


def test_many_equal_rows_are_numbered_in_several_tasks(spark):
    counted = spark.createDataFrame([("P", 7, 300_000), ("P", 3, 2)], "province string, v long, n long")
    found = rank_counted(counted, "province", "v", [], "n")
    assert found.where("v = 7").selectExpr("spark_partition_id() AS task").distinct().count() > 1
    assert found.selectExpr("min(position)", "max(position)", "count(distinct position)").first()[:] == (1, 300_002, 300_002)
    assert {row.rank for row in found.where("v = 3").collect()} == {300_001}


def test_employment_by_province(tables):
    assert rows(datasets.employment_by_province(*tables[:2])) == Counter([
        ("P", 65, "0.0 M", 1), ("Q", 14, "0.0 M", 2), (None, 13, "0.0 M", 3)])


def test_error_rates_name_every_source_also_without_rows(spark, tables):
    register = spark.createDataFrame([], schemas.SCHOOL_REGISTER)
    records = spark.createDataFrame([], schemas.EMPLOYMENT_RECORDS)
    expected = [(source, stage, 0, 0, 0, None, None) for source in ("schools", "employment") for stage in ("before", "after")]
    assert rows(quality.code_error_rates(register, records, tables[0])) == Counter(expected)


def test_levels_counted_from_the_register_equal_those_of_its_tables(spark, medium, odd):
    """One scan of the register gives what joining schools to their levels gives, schools in several departments included."""
    for folder in (medium, odd):
        register = spark.read.schema(schemas.SCHOOL_REGISTER).parquet(f"{folder}/school_register.parquet")
        moved = register.limit(500).withColumn("codigo_localidad", F.lit("06441010"))
        register = register.unionByName(moved)
        joined = reports.level_counts_by_department(normalise.normalise_schools(register), normalise.school_levels(register))
        found = rows(reports.registered_level_counts(register).where("kindergartens + primaries + secondaries > 0"))
        assert found and found == rows(joined.where("kindergartens + primaries + secondaries > 0"))
    table = spark.read.schema(schemas.SCHOOL_REGISTER).parquet(f"{medium}/school_register.parquet")
    plan = reports.registered_level_counts(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
