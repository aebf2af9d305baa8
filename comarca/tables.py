"""The five raw inputs of a folder and the normalised tables built from them.

``RegionalTables(spark, folder)`` is the entry point of every job: it reads
the raw Parquet inputs with declared schemas and exposes the normalised
tables as lazy DataFrames.  Nothing is computed until a job runs an action,
so each job reads only the columns and rows its plan needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from . import schemas
from .config import DEFAULTS, Settings
from .operators import census, normalise
from .session import job_folder
from .sources.files import read_if_there

QUARANTINE_JOB = "census_quarantine"


def quarantine_path(spark: SparkSession, folder: str) -> str:
    """Where the list of quarantined census sheets of an input folder is kept."""
    return job_folder(spark, QUARANTINE_JOB, folder.rstrip("/"))


class RegionalTables:
    """Raw and normalised tables of one input folder.

    ``quarantine`` names census sheets to leave out of the departments table:
    ``"stored"`` (the default) reads the list that the census layout check
    wrote for this folder, if any, and leaves out the listed sheets whose cells
    are still the same; a DataFrame with a ``source_file`` column gives the list
    directly; ``None`` keeps every sheet.  A malformed sheet that is not
    quarantined stops the job with an error naming sheet and row.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                 quarantine="stored"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.settings = settings
        self.quarantine = quarantine

    def _quarantined(self) -> DataFrame | None:
        """Names of the sheets to leave out."""
        if isinstance(self.quarantine, DataFrame):
            return self.quarantine.select("source_file").distinct()
        if self.quarantine != "stored":
            return None
        listed = read_if_there(self.spark, quarantine_path(self.spark, self.folder), schemas.QUARANTINE)
        if listed is None:
            return None
        return census.sheet_fingerprints(self.census_sheet).join(
            listed, ["source_file", "fingerprint"], "left_semi").select("source_file")

    @property
    def census_cells(self) -> DataFrame:
        """Census cells of the sheets that are not quarantined."""
        quarantined = self._quarantined()
        if quarantined is None:
            return self.census_sheet
        return self.census_sheet.join(quarantined, "source_file", "left_anti")

    def raw(self, name: str) -> DataFrame:
        """A raw input table, read with its declared schema from ``<name>.parquet``.

        That is one file or a folder of parts; a missing table stops the job.
        """
        return self.spark.read.schema(schemas.RAW[name]).parquet(
            f"{self.folder}/{name}.parquet").select(schemas.RAW[name].names)  # stored partitions come last

    @property
    def school_register(self) -> DataFrame:
        return self.raw("school_register")

    @property
    def employment_records(self) -> DataFrame:
        return self.raw("employment_records")

    @property
    def activity_catalogue(self) -> DataFrame:
        return self.raw("activity_catalogue")

    @property
    def census_sheet(self) -> DataFrame:
        return self.raw("census_sheet")

    @property
    def department_outlines(self) -> DataFrame:
        return self.raw("department_outlines")

    @cached_property
    def departments(self) -> DataFrame:
        """One row per census block, with age bands, printed total and province."""
        populations = census.census_populations(self.census_cells, self.settings)
        provinces = normalise.first_province_by_department(self.employment_records, self.settings)
        return normalise.attach_province(populations, provinces)

    @cached_property
    def employment(self) -> DataFrame:
        """Employment records of the report year."""
        return normalise.normalise_employment(self.employment_records, settings=self.settings)

    def employment_of(self, year: int) -> DataFrame:
        return normalise.normalise_employment(self.employment_records, year, self.settings)

    @cached_property
    def schools(self) -> DataFrame:
        return normalise.normalise_schools(self.school_register, self.settings)

    @cached_property
    def school_levels(self) -> DataFrame:
        return normalise.school_levels(self.school_register, self.settings)

    @cached_property
    def activities(self) -> DataFrame:
        return normalise.normalise_activities(self.activity_catalogue)
