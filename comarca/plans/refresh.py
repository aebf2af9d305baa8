"""The whole project in one restartable job: raw inputs to tables, reports, charts and maps.

Every stage writes its result as a table below the run's folder and reads
it back, so later stages start from stored tables (short lineage, nothing
recomputed) and a lost executor only repeats the tasks of the running
stage.  After each stage a row is appended to the run's progress table; a
rerun with the same ``run_id`` skips the stages already recorded and
continues with the first missing one.  Stages replace their own output, so
repeating a stage that was cut short is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULTS, Settings
from ..operators import census, datasets, normalise, reports, spatial, topology
from ..functions.codes import code_prefix
from ..sources.files import read_if_there
from ..sources.sinks import write_report, write_table
from ..session import job_folder
from ..tables import RegionalTables
from .reports import EMPLOYMENT_HEADINGS, EXPORTER_HEADINGS, RANKING_HEADINGS, SUPPLY_HEADINGS
from .spatial import GAP_TOLERANCE_DEGREES

PROGRESS_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])


class Run:
    """The folder, progress and stored tables of one refresh run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.progress_path = f"{self.root}/_progress"
        progress = read_if_there(spark, self.progress_path, PROGRESS_SCHEMA)
        done = progress.collect() if progress is not None else []
        # The progress table holds one small row per finished stage.
        self.done = {r["stage"]: r["path"] for r in done}

    def path(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def table(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage))

    def _record(self, stage: str, rows: int) -> None:
        row = self.spark.createDataFrame([(stage, self.path(stage), rows)], PROGRESS_SCHEMA)
        row.write.mode("append").parquet(self.progress_path)
        self.done[stage] = self.path(stage)

    def stage(self, name: str, build) -> DataFrame:
        """Run ``build()`` and store it as table ``name``, unless an earlier attempt finished it."""
        if name not in self.done:
            written = write_table(build(), self.path(name))
            self._record(name, written.count())
        return self.table(name)

    def report(self, name: str, build, headings: dict, single_file: bool = True) -> DataFrame:
        """Like :meth:`stage`, and also print the report as CSV in position order."""
        if name not in self.done:
            written = write_table(build(), self.path(name))
            write_report(written, f"{self.root}/printed/{name}", headings, single_file=single_file)
            self._record(name, written.count())
        return self.table(name)

    def summary(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(self.progress_path)


def regional_refresh(spark: SparkSession, folder: str, run_id: str | None = None,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Build every table, report, chart dataset and map dataset from the raw inputs of ``folder``.

    Returns the run's progress table: one row per stage with its stored path
    and row count.  Pass the ``run_id`` of an interrupted run to resume it.
    """
    run = Run(spark, job_folder(spark, "regional_refresh", folder.rstrip("/"), run_id or uuid.uuid4().hex))
    raw = RegionalTables(spark, folder, settings, quarantine=None)

    errors = run.stage("census_block_errors", lambda: census.census_block_errors(raw.census_sheet, settings))
    quarantine = run.stage("census_quarantine", lambda: errors.select("source_file").distinct())
    clean_cells = raw.census_sheet.join(quarantine, "source_file", "left_anti")

    def departments_table():
        populations = census.census_populations(clean_cells, settings)
        provinces = normalise.first_province_by_department(raw.employment_records, settings)
        return normalise.attach_province(populations, provinces)

    departments = run.stage("departments", departments_table)
    employment = run.stage("employment", lambda: normalise.normalise_employment(raw.employment_records, None, settings))
    schools = run.stage("schools", lambda: normalise.normalise_schools(raw.school_register, settings))
    levels = run.stage("school_levels", lambda: normalise.school_levels(raw.school_register, settings))
    activities = run.stage("activities", lambda: normalise.normalise_activities(raw.activity_catalogue))

    supply = run.report("report_school_supply", lambda: reports.school_supply(departments, schools, levels),
                        SUPPLY_HEADINGS)
    run.report("report_employment", lambda: reports.employment_report(departments, employment), EMPLOYMENT_HEADINGS)
    run.report("report_exporters_by_gender",
               lambda: reports.exporters_by_gender(schools, departments, employment, settings.women),
               EXPORTER_HEADINGS)
    run.stage("report_leading_activity", lambda: reports.leading_activity(departments, employment))
    run.report("report_exporter_ranking", lambda: reports.exporter_ranking(departments, employment),
               RANKING_HEADINGS, single_file=False)

    run.stage("employment_by_province", lambda: datasets.employment_by_province(departments, employment))
    run.stage("population_vs_schools", lambda: datasets.population_vs_schools(supply))
    run.stage("school_medians", lambda: datasets.school_medians(supply))
    run.stage("school_box_summary", lambda: datasets.school_box_summary(supply))
    rates = run.stage("per_capita_rates", lambda: datasets.per_capita_rates(departments, employment, schools))
    run.stage("rates_linear_fit", lambda: datasets.rates_linear_fit(rates))
    run.stage("gender_share_by_sector",
              lambda: datasets.gender_share_by_sector(employment, activities, settings.women, settings.label_width))
    run.stage("share_extremes", lambda: datasets.share_extremes(
        employment, activities, settings.extremes_k, settings.women, settings.label_width))
    run.stage("national_female_share", lambda: datasets.national_share(employment, settings.women))

    outlines = run.stage("outlines", lambda: spatial.outline_table(raw.department_outlines))
    projected = run.stage("projected_outlines", lambda: spatial.reproject(
        spatial.continental(outlines, settings.min_centroid_y).select("in1", "geometry")))
    run.stage("employment_map", lambda: spatial.map_dataset(projected, rates, "employees", settings.employment_cap))
    run.stage("school_map", lambda: spatial.map_dataset(projected, rates, "schools", settings.school_cap))

    def provinces():
        kept = spatial.continental(outlines, settings.min_centroid_y).select("in1", "geometry")
        snapped = topology.snap_vertices(kept, GAP_TOLERANCE_DEGREES)
        dissolved = topology.dissolve(snapped, code_prefix("in1", 2)).withColumnRenamed("group", "in1")
        return spatial.reproject(dissolved).select(F.col("in1").alias("province_code"), "geometry", "srid")

    run.stage("province_outlines", provinces)
    return run.summary()
