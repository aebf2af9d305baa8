"""Helpers shared by the job functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import job_folder


def output_path(spark: SparkSession, name: str, folder: str, output: str | None = None, *parameters) -> str:
    """Where a job writes: the caller's path, or a stable folder for this job, input and parameters."""
    return output or job_folder(spark, name, folder, *map(repr, parameters))
