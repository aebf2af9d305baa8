"""Shift-share, concentration and SQL steps against small results worked out by hand."""

from __future__ import annotations

import pytest

from comarca import schemas
from comarca.operators import territory
from comarca.plans.steps import sql_steps_over_tables


def test_shift_share_adds_up(spark):
    """Nation 100 to 150 (G = 0.5): sector A 60 to 120 (g = 1), sector B 40 to 30 (g = -0.25)."""
    def record(year, code, letter, employees):
        row = dict.fromkeys(schemas.EMPLOYMENT_RECORDS.names)
        return tuple((row | {"anio": year, "in_departamentos": code, "letra": letter, "empleo": employees}).values())

    rows = [record(2021, "1001", "A", 60), record(2021, "1002", "B", 40), record(2022, "1001", "A", 100),
            record(2022, "1002", "A", 20), record(2022, "1002", "B", 30), record(2022, "1003", "B", None), record(2020, "9", "A", 5)]
    found = territory.employment_shift_share(spark.createDataFrame(rows, schemas.EMPLOYMENT_RECORDS), 2022, 2021)
    assert sorted(map(tuple, found.collect())) == [
        ("01001", 60, 100, 30.0, 30.0, -20.0), ("01002", 40, 50, 20.0, -30.0, 20.0), ("01003", 0, 0, 0.0, 0.0, 0.0)]


def test_concentration(spark):
    rates = spark.createDataFrame([(0, 5, None), (0, 5, None), (1, 5, None), (3, 5, None)], "pop_total long, employees long, schools long")
    assert sorted(map(tuple, territory.territorial_concentration(rates).collect())) == [
        ("employees", 4, 20, 0.0, 2), ("population", 4, 4, 0.625, 1), ("schools", 4, 0, None, None)]


def test_sql_steps(spark, small):
    found = sql_steps_over_tables(spark, small)
    assert found.columns == ["activity_code", "activity", "sector", "departments", "employees"] and found.count() > 0
    steps = [("First", "SELECT count(*) AS n FROM Schools"), ("second", "SELECT n + 1 AS m FROM FIRST")]
    schools = spark.read.parquet(f"{small}/school_register.parquet").count()
    assert sql_steps_over_tables(spark, small, steps).first().m == schools + 1
    with pytest.raises(Exception, match="nowhere"):
        sql_steps_over_tables(spark, small, [("a", "SELECT * FROM nowhere")])
    assert not spark.catalog.tableExists("first")
