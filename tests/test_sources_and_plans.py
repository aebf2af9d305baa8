"""Round trips through the sources and sinks, and checks on the physical plans."""

from __future__ import annotations

import contextlib
import glob
import io
import os
import tempfile

import pyarrow.parquet as pq

from comarca import schemas
from comarca.operators import reports
from comarca.sources.files import TIMESTAMP_FORMAT, scan_csv, sql_over_frames
from comarca.sources.sinks import write_report, write_table
from comarca.tables import RegionalTables

from .oracle import rows_of_spark


def test_csv_round_trip_keeps_codes_as_text(spark, medium):
    records = spark.read.schema(schemas.EMPLOYMENT_RECORDS).parquet(f"{medium}/employment_records.parquet")
    folder = tempfile.mkdtemp(prefix="csv-")
    records.write.mode("overwrite").option("header", True).option("escape", '"') \
        .option("timestampFormat", TIMESTAMP_FORMAT).csv(folder)
    back = scan_csv(spark, folder, schemas.EMPLOYMENT_RECORDS)
    assert rows_of_spark(back) == rows_of_spark(records)


def test_table_round_trip_replaces_old_output(spark, small):
    t = RegionalTables(spark, small)
    folder = tempfile.mkdtemp(prefix="table-")
    write_table(t.activities.limit(3), folder)
    stored = write_table(t.activities, folder)
    assert rows_of_spark(stored) == rows_of_spark(t.activities)


def test_report_is_printed_in_position_order(spark, medium):
    t = RegionalTables(spark, medium)
    report = reports.employment_report(t.departments, t.employment)
    for single in (True, False):
        folder = tempfile.mkdtemp(prefix="report-")
        write_report(report, folder, {"province": "Provincia", "employees": "Empleados"}, single_file=single)
        lines = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
            with open(part, encoding="utf-8") as handle:
                rows = handle.read().splitlines()
            assert rows[0] == "Provincia,department,Empleados"
            lines.extend(rows[1:])
        assert len(lines) == report.count()
        expected = [r["department"] for r in report.orderBy("position").collect()]
        printed = spark.read.option("header", True).csv(folder).collect()
        assert [r["department"] for r in printed] == expected


def test_sql_over_frames(spark, small):
    t = RegionalTables(spark, small)
    got = sql_over_frames(spark, "SELECT count(*) AS n FROM {e} WHERE gender = 'Mujeres'", e=t.employment).first()
    assert got["n"] == t.employment.where("gender = 'Mujeres'").count()


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_year_and_columns_reach_the_scan(spark, small):
    t = RegionalTables(spark, small)
    plan = _plan(reports.leading_activity(t.departments, t.employment))
    assert "EqualTo(anio,2022)" in plan
    scan = [line for line in plan.splitlines() if "employment_records" in line or "ReadSchema" in line]
    assert not any("fecha_publicacion" in line for line in scan)


def test_reports_run_without_python_and_without_global_windows_over_facts(spark, small):
    t = RegionalTables(spark, small)
    for df in (reports.leading_activity(t.departments, t.employment),
               reports.school_supply(t.departments, t.schools, t.school_levels),
               reports.exporter_ranking(t.departments, t.employment)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    ranking = _plan(reports.exporter_ranking(t.departments, t.employment))
    alone = ranking.split("(Window)") if "SinglePartition" in ranking else []
    assert ranking.count("SinglePartition") <= 1 and "exporters" not in "".join(
        line for part in alone for line in part.splitlines() if "SinglePartition" in line)


def test_parquet_inputs_are_read_with_declared_types(spark, small):
    t = RegionalTables(spark, small)
    assert t.employment_records.schema["in_departamentos"].dataType.simpleString() == "string"
    assert pq.ParquetFile(f"{small}/employment_records.parquet").metadata.num_rows == t.employment_records.count()
