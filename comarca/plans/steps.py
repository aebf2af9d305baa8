"""An analyst's own SQL over the normalised tables, step by step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULTS, Settings
from ..tables import RegionalTables

TABLES = ("departments", "employment", "schools", "school_levels", "activities")

#: In how many departments each catalogued activity employs people.
ACTIVITY_SPREAD = (
    ("activity_sums", """
        SELECT department_id, activity_code, sum(coalesce(employees, 0)) AS employees
        FROM employment LEFT SEMI JOIN departments USING (department_id)
        GROUP BY department_id, activity_code"""),
    ("activity_spread", """
        SELECT a.activity_code, a.clae6_desc AS activity, a.sector,
               coalesce(s.departments, 0) AS departments, coalesce(s.employees, 0) AS employees
        FROM activities a LEFT JOIN (
            SELECT activity_code, count_if(employees > 0) AS departments, sum(employees) AS employees
            FROM activity_sums GROUP BY activity_code) s ON a.activity_code = s.activity_code"""),
)


def sql_steps_over_tables(spark: SparkSession, folder: str, steps: Sequence[tuple[str, str]] = ACTIVITY_SPREAD,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """Run named SQL queries in order and return the last one's rows.

    A query reads the normalised tables and the earlier steps by name.  The names
    live in a session of their own, so they neither clash with nor outlast
    anything in the caller's; an unknown name stops the job.
    """
    if not steps:
        raise ValueError("at least one step is needed")
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    tables = RegionalTables(own, folder, settings)
    for name in TABLES:
        getattr(tables, name).createOrReplaceTempView(name)
    for name, query in steps:
        result = own.sql(query)
        result.createOrReplaceTempView(name)
    return result
