"""School planning and register history against results worked out by hand or by NumPy."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from comarca import schemas
from comarca.operators import planning
from comarca.operators.versions import extend_history, validity_periods
from comarca.plans.datasets import per_capita_rates, school_supply_drivers


def test_school_age_projection(spark):
    lines = [("AREA # 06441", "Alfa"), ("Edad", "Casos"), ("0", "4"), ("2", "6"), ("3", "20"), ("9", "7"), ("10", "5"),
             ("Total", "42"), ("AREA # 02014", "Beta"), ("Edad", "Casos"), ("14", "3"), ("Total", "3")]
    cells = spark.createDataFrame(
        [("s", 13 + at, None, *line, None, None) for at, line in enumerate(lines)], schemas.CENSUS_SHEET)
    blank = dict.fromkeys(schemas.SCHOOL_REGISTER.names)
    schools = [(1, "1", None), (1, "1", None), (2, "1", "1"), (3, None, "1")]
    register = spark.createDataFrame(
        [tuple((blank | {"cueanexo": key, "codigo_localidad": "06441010", "comun": "1", "nivel_inicial_jardin": young,
                         "primario": primary}).values()) for key, young, primary in schools], schemas.SCHOOL_REGISTER)
    found = {tuple(row)[:2]: tuple(row)[2:] for row in planning.school_age_projection(cells, register).collect()}
    assert found == {
        ("06441", "Jardin"): (20, 10, 2, 1.0), ("06441", "Primaria"): (12, 27, 2, 4.5),
        ("06441", "Secundaria"): (0, 5, 0, None),
        ("02014", "Jardin"): (0, 0, 0, None), ("02014", "Primaria"): (0, 0, 0, None), ("02014", "Secundaria"): (3, 3, 0, 0.0)}
    far = planning.school_age_projection(cells, register, years=4).where("level = 'Jardin'")
    assert {row.population_then for row in far.collect()} == {None}


def test_drivers_equal_a_least_squares_fit(spark, medium):
    rates = per_capita_rates(spark, medium).dropna(subset=["pop_total", "employees", "schools"]).toPandas()
    x, y = rates[["pop_total", "employees"]].to_numpy(float), rates["schools"].to_numpy(float)
    fit = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)
    both = 1 - fit[1][0] / ((y - y.mean()) ** 2).sum()
    found = {row.driver: row for row in school_supply_drivers(spark, medium).collect()}
    for at, (driver, other) in enumerate([("population", "employment"), ("employment", "population")]):
        row = found[driver]
        assert row.n == len(y) and row.coefficient == pytest.approx(fit[0][at + 1])
        assert row.beta == pytest.approx(fit[0][at + 1] * x[:, at].std() / y.std())
        assert row.r2_alone == pytest.approx(np.corrcoef(x[:, at], y)[0, 1] ** 2)
        assert row.r2_added == pytest.approx(both - found[other].r2_alone)


@pytest.mark.parametrize("rows", [[], [(1, 2, 3)] * 3, [(1, 2, 5), (2, 4, 6), (3, 6, 9), (4, 8, 1)], [(1, 2, 5), (2, 9, 5), (3, 6, 5), (7, 8, 5)]])
def test_drivers_that_cannot_be_fitted(spark, rows):
    """No rows, too few, drivers on one line, a constant number of schools."""
    found = planning.school_supply_drivers(spark.createDataFrame(rows, "pop_total long, employees long, schools long"))
    assert sorted(map(tuple, found.collect())) == [(d, len(rows), *[None] * 4) for d in ("employment", "population")]


def test_history_is_the_same_however_rows_arrive(spark, tmp_path):
    schema = "school long, stamp timestamp, name string"
    day = [datetime(2024, 1, d) for d in range(1, 5)]
    rows = [(1, day[0], "a"), (1, day[2], "b"), (1, day[2], "c"), (1, day[0], "a"), (2, day[1], None), (1, None, "z"), (None, day[1], "n")]
    whole = validity_periods(spark.createDataFrame(rows, schema), "school", "stamp")
    expected = {(1, 1, None, day[0], "z"), (1, 2, day[0], day[2], "a"), (1, 3, day[2], None, "b"), (1, 3, day[2], None, "c"),
                (2, 1, day[1], None, None), (None, 1, day[1], None, "n")}
    assert set(map(tuple, whole.collect())) == expected and whole.count() == len(expected)
    for part in (rows[1:3], rows[:2], rows[3:]):
        history = extend_history(spark, str(tmp_path / "history"), spark.createDataFrame(part, schema), "school", "stamp")
    assert set(map(tuple, history.collect())) == expected and history.count() == len(expected)
