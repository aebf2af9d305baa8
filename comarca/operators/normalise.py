"""Raw inputs to the normalised tables every report reads.

Each function is a lazy ``DataFrame -> DataFrame`` step: projections, code
repair and filters that Catalyst pushes into the Parquet scan, so only the
needed columns and the report year are ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULTS, LEVEL_FLAGS, Settings
from ..functions.codes import code_prefix, flag_set, recode, zero_pad


def employment_department_code(c, settings: Settings = DEFAULTS) -> F.Column:
    """A published department code padded to 5 characters and repaired."""
    return recode(zero_pad(c, 5), settings.employment_recode)


def school_department_code(c, settings: Settings = DEFAULTS, repair: bool = True) -> F.Column:
    """A register locality code padded to 8 characters, cut to its department, repaired once."""
    code = code_prefix(zero_pad(c, 8), 5)
    return recode(code, settings.school_recode) if repair else code


def normalise_employment(raw: DataFrame, year: int | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """The employment table of one year: one row per record, repeats kept."""
    year = settings.report_year if year is None else year
    return raw.where(F.col("anio") == F.lit(year)).select(
        F.col("clae6").alias("activity_code"),
        employment_department_code("in_departamentos", settings).alias("department_id"),
        F.col("genero").alias("gender"),
        F.col("empleo").alias("employees"),
        F.col("establecimientos").alias("establishments"),
        F.col("empresas_exportadoras").alias("exporters"),
    )


def normalise_schools(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The schools table: one row per register row, with its department code."""
    return raw.select(
        F.col("cueanexo").alias("school_id"),
        school_department_code("codigo_localidad", settings).alias("department_id"),
        F.col("nombre").alias("school"),
        F.col("sector").alias("school_sector"),
    )


def offered_levels() -> F.Column:
    """The levels a register row offers, as an array of zero to three labels."""
    return F.filter(
        F.array(*[F.when(flag_set(flag), F.lit(level)) for flag, level in LEVEL_FLAGS]),
        lambda level: level.isNotNull(),
    )


def school_levels(raw: DataFrame, settings: Settings = DEFAULTS, key: F.Column | None = None) -> DataFrame:
    """One row per mainstream register row and level it offers: zero to three rows each.

    ``key`` names the row (default: ``cueanexo`` as ``school_id``).
    """
    key = F.col("cueanexo").alias("school_id") if key is None else key
    return raw.where(flag_set(settings.mainstream_flag)).select(key, F.explode(offered_levels()).alias("level"))


def normalise_activities(raw: DataFrame) -> DataFrame:
    """The activity catalogue under the names reports use; rows unchanged."""
    return raw.select(
        F.col("clae6").alias("activity_code"), "clae6_desc", "clae3", "clae2", "letra",
        F.col("letra_desc").alias("sector"),
    )


def first_province_by_department(raw_employment: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each repaired department code with the province of its first record in storage order.

    Reads every year.  "First" is the smallest (file, row position) of the
    Parquet scan, which is stable across runs and retries.  The records are
    first reduced by a hash aggregation to the earliest row per (code,
    province name, file), which collapses each scan task to a few rows per
    code, so only that small table meets the ordered ``min_by`` over
    (file, row).  A department holding a large share of the records costs no
    more than any other.  The capital's ``CABA`` becomes ``Buenos Aires``.
    """
    per_file = raw_employment.groupBy(
        employment_department_code("in_departamentos", settings).alias("department_id"),
        F.col("provincia"), F.col("_metadata.file_path").alias("file_path"),
    ).agg(F.min("_metadata.row_index").alias("row_index"))
    firsts = per_file.groupBy("department_id").agg(
        F.min_by("provincia", F.struct("file_path", "row_index")).alias("province"))
    return firsts.select("department_id", recode("province", settings.province_recode).alias("province"))


def attach_province(populations: DataFrame, provinces: DataFrame) -> DataFrame:
    """Left-join the province lookup; departments without records keep a NULL province.

    Both sides hold one row per department, bounded by the country's
    geography, so the planner broadcasts the lookup by its size.
    """
    joined = populations.join(provinces, "department_id", "left")
    return joined.select(
        "department_id", "department", "province", "pop_kindergarten", "pop_primary",
        "pop_secondary", "pop_total",
    )
