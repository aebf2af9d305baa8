"""Incremental jobs: raw files arriving in a folder, processed as Structured Streaming queries.

Each job reads the table's files as a file stream (one micro-batch per set
of new files), keeps its progress and state in a checkpoint below the
cluster's shared checkpoint folder, and writes through a sink that commits
each batch exactly once.  Run with ``availableNow`` the query processes
everything that has arrived and stops; run again after new files land and
it resumes where it stopped, neither losing nor repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import DEFAULTS, Settings
from ..operators import normalise
from ..session import job_folder
from ..sources.sinks import write_table
from ..tables import RegionalTables

# Bump when a job's output definition changes, so old progress is not reused.
STATE_VERSION = "2"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of table ``name`` in ``folder``, one file or a folder of parts, as a stream."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    spark.read.schema(schemas.RAW[name]).parquet(path)  # stops on a missing table, where a stream would wait for it
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[t]")  # as a pattern, since a stream's plain path must be a folder


def _folders(spark, job, folder, output, checkpoint, *parameters):
    """Table and progress of a job; other parameters have a progress of their own."""
    base = job_folder(spark, job, folder.rstrip("/"), STATE_VERSION, *map(repr, parameters))
    return output or f"{base}/table", checkpoint or f"{base}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def employment_stream_ingest(spark: SparkSession, folder: str, year: int | None = None,
                             output: str | None = None, checkpoint: str | None = None,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Append newly arrived employment records of one year to the employment table.

    The file sink records every committed batch in its own log, so a batch
    retried after a failure replaces its files instead of adding them again.
    """
    table, progress = _folders(spark, "employment_stream_ingest", folder, output, checkpoint, year, settings)
    rows = normalise.normalise_employment(stream_table(spark, folder, "employment_records"), year, settings)
    query = (rows.writeStream.format("parquet").option("checkpointLocation", progress)
             .trigger(availableNow=True).start(table))
    _run(query)
    return spark.read.schema(schemas.EMPLOYMENT).parquet(table)


def _replace_with(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def employment_stream_province_totals(spark: SparkSession, folder: str, output: str | None = None,
                                      checkpoint: str | None = None,
                                      settings: Settings = DEFAULTS) -> DataFrame:
    """Keep employees (and women's employees) of the report year per province up to date.

    Records are joined to the fixed departments lookup as they arrive; the
    running sums per province live in the query's state store, checkpointed
    with its progress, and every batch rewrites the small totals table.
    """
    table, progress = _folders(spark, "employment_stream_province_totals", folder, output, checkpoint, settings)
    lookup = RegionalTables(spark, folder, settings).departments.select("department_id", "province")
    departments = write_table(lookup, f"{progress}-departments")  # computed once, not in every batch
    records = normalise.normalise_employment(stream_table(spark, folder, "employment_records"), None, settings)
    joined = records.join(departments, "department_id", "left")
    totals = joined.groupBy("province").agg(
        F.sum("employees").alias("employees"),
        F.sum(F.when(F.col("gender") == settings.women, F.col("employees"))).alias("women_employees"))
    query = (totals.writeStream.outputMode("complete").option("checkpointLocation", progress)
             .foreachBatch(_replace_with(table)).trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(table)


def register_stream_level_counts(spark: SparkSession, folder: str, output: str | None = None,
                                 checkpoint: str | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Maintain mainstream level counts per department code as register rows arrive."""
    table, progress = _folders(spark, "register_stream_level_counts", folder, output, checkpoint, settings)
    register = stream_table(spark, folder, "school_register")
    code = normalise.school_department_code("codigo_localidad", settings).alias("department_id")
    levels = normalise.school_levels(register, settings, key=code)
    counts = levels.groupBy("department_id", "level").agg(F.count(F.lit(1)).alias("level_rows"))
    query = (counts.writeStream.outputMode("complete").option("checkpointLocation", progress)
             .foreachBatch(_replace_with(table)).trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(table)
