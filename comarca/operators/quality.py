"""Data-quality audits of the raw inputs and the normalised tables.

Each audit is one or two aggregations: codes are checked against the
department list with a join to its distinct codes (bounded by geography),
and repeated keys are found with partial aggregation, so a key repeated a
million times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULTS, OFFER_FLAGS, Settings
from ..functions.codes import flag_set, strip_text, zero_pad
from .normalise import employment_department_code, school_department_code

_ASCII_LOCALITY = r"^[0-9]{7,8}$"


def code_error_rates(register: DataFrame, records: DataFrame, departments: DataFrame,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Share of school and employment rows whose department code is missing or unknown.

    Four rows, also for an empty source: (schools | employment) x (before |
    after) the code repair.  Each source is scanned once and counted per pair
    of codes; only the counts meet the valid codes.
    """
    schools = register.select(
        F.lit("schools").alias("source"),
        school_department_code("codigo_localidad", settings, repair=False).alias("before"),
        school_department_code("codigo_localidad", settings).alias("after"))
    employment = records.where(F.col("anio") == settings.report_year).select(
        F.lit("employment").alias("source"),
        zero_pad("in_departamentos", 5).alias("before"),
        employment_department_code("in_departamentos", settings).alias("after"))
    pairs = schools.unionByName(employment).groupBy("source", "before", "after").agg(F.count(F.lit(1)).alias("n"))
    coded = pairs.unpivot(["source", "n"], ["before", "after"], "stage", "code")
    valid = departments.select(F.col("department_id").alias("code")).distinct().withColumn("_valid", F.lit(True))
    counted = coded.groupBy("source", "stage", "code").agg(F.sum("n").alias("n")).join(valid, "code", "left")
    found = counted.groupBy("source", "stage").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("code").isNull(), F.col("n"))).alias("missing"),
        F.sum(F.when(F.col("code").isNotNull() & F.col("_valid").isNull(), F.col("n"))).alias("unknown"),
    )
    wanted = register.sparkSession.createDataFrame(
        [(source, stage) for source in ("schools", "employment") for stage in ("before", "after")],
        "source string, stage string")
    counts = wanted.join(found, ["source", "stage"], "left").na.fill(0, ["rows", "missing", "unknown"])
    return counts.select(
        "source", "stage", "rows", "missing", "unknown",
        F.try_divide(F.col("missing").cast("double"), F.col("rows").cast("double")).alias("missing_rate"),
        F.try_divide(F.col("unknown").cast("double"), F.col("rows").cast("double")).alias("unknown_rate"),
    )


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs more than once, NULL being a key like any other.

    The keys are counted first, so that only these rows are ever shuffled whole.
    """
    repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def key_violations_of(df: DataFrame, table_name: str, key: str, dependents: list[str]) -> DataFrame:
    """Keys of ``df`` that occur in more than one row, with their number of distinct dependent tuples."""
    grouped = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*dependents)).alias("versions"),
    )
    return grouped.where(F.col("rows") > 1).select(
        F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows", "versions")


def key_violations(departments: DataFrame, schools: DataFrame, activities: DataFrame) -> DataFrame:
    """Repeated keys of the departments, schools and activities tables."""
    return (
        key_violations_of(departments, "departments", "department_id",
                          ["department", "province", "pop_kindergarten", "pop_primary", "pop_secondary",
                           "pop_total"])
        .unionByName(key_violations_of(repeated_rows(schools, "school_id"), "schools", "school_id",
                                       ["department_id", "school", "school_sector"]))
        .unionByName(key_violations_of(activities, "activities", "activity_code",
                                       [c for c in activities.columns if c != "activity_code"]))
    )


def unknown_school_departments(register: DataFrame, departments: DataFrame,
                               settings: Settings = DEFAULTS) -> DataFrame:
    """Registered schools per department code that no census department has (NULL included)."""
    counted = register.groupBy(school_department_code("codigo_localidad", settings).alias("department_id")).agg(
        F.count(F.lit(1)).alias("schools"), F.min("codigo_localidad").alias("sample_locality"))
    return counted.join(departments.select("department_id").distinct(), "department_id", "left_anti")


def uncatalogued_activities(employment: DataFrame, activities: DataFrame) -> DataFrame:
    """Activity codes of the employment table missing from the catalogue, with rows and employees."""
    counted = employment.groupBy("activity_code").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("employees").alias("employees"))
    return counted.join(activities.select("activity_code").distinct(), "activity_code", "left_anti")


def texts_digest(columns: list[str]) -> Column:
    """SHA-256 of several text columns; each text goes in with its length, so that only equal columns agree."""
    texts = [F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)) for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in texts]), 256))


def register_duplicate_rows(register: DataFrame) -> DataFrame:
    """Schools registered in more than one row: rows, distinct rows and exact repeats.

    Rows are compared by a digest of their texts, which is all of the texts that is shuffled.
    """
    texts = [name for name, kind in register.dtypes if kind == "string" and name != "cueanexo"]
    rows = register.select(*[c for c in register.columns if c not in texts], texts_digest(texts).alias("_texts"))
    grouped = repeated_rows(rows, "cueanexo").groupBy("cueanexo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[c for c in rows.columns if c != "cueanexo"])).alias("distinct_rows"),
        F.max("fecha_actualizacion").alias("latest_update"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "cueanexo", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "latest_update")


def register_flag_profile(register: DataFrame) -> DataFrame:
    """Every raw value of the fourteen offer flags, with its count and whether it counts as set."""
    flags = register.select(*OFFER_FLAGS).unpivot([], list(OFFER_FLAGS), "flag", "raw_value")
    counted = flags.groupBy("flag", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("flag", "raw_value", "rows", flag_set("raw_value").alias("is_set"))


def register_problems() -> F.Column:
    """The placement problems of a register row: ``no_id``, ``no_locality``, ``bad_locality``."""
    stripped = strip_text("codigo_localidad")
    problems = F.array(
        F.when(F.col("cueanexo").isNull(), F.lit("no_id")),
        F.when(F.col("codigo_localidad").isNull(), F.lit("no_locality")),
        F.when(F.col("codigo_localidad").isNotNull() & ~stripped.rlike(_ASCII_LOCALITY), F.lit("bad_locality")),
    )
    return F.filter(problems, lambda p: p.isNotNull())


def register_code_validation(register: DataFrame) -> DataFrame:
    """Register rows that cannot be placed in a department, one row per problem."""
    return register.select("cueanexo", "codigo_localidad", F.explode(register_problems()).alias("problem"))


def quarantined_register_rows(register: DataFrame) -> DataFrame:
    """Whole register rows with at least one placement problem, with their problems."""
    flagged = register.select("*", register_problems().alias("problems"))
    return flagged.where(F.size("problems") > 0)


def employment_duplicate_keys(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Employment keys published more than once, with their distinct versions and publication span."""
    keyed = records.select(
        "anio", employment_department_code("in_departamentos", settings).alias("department_id"),
        "clae6", "genero", "empleo", "establecimientos", "empresas_exportadoras", "fecha_publicacion")
    grouped = keyed.groupBy("anio", "department_id", "clae6", "genero").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("empleo", "establecimientos", "empresas_exportadoras", "fecha_publicacion"))
        .alias("versions"),
        F.min("fecha_publicacion").alias("first_published"),
        F.max("fecha_publicacion").alias("last_published"),
    )
    return grouped.where(F.col("rows") > 1)


def departments_without_facts(departments: DataFrame, schools: DataFrame, employment: DataFrame) -> DataFrame:
    """Departments lacking registered schools or report-year employment, with flags saying which."""
    with_schools = schools.select("department_id").distinct().withColumn("has_schools", F.lit(True))
    with_jobs = employment.select("department_id").distinct().withColumn("has_employment", F.lit(True))
    flagged = (
        departments.select("department_id", "department", "province")
        .join(with_schools, "department_id", "left").join(with_jobs, "department_id", "left")
        .select("department_id", "department", "province",
                F.coalesce("has_schools", F.lit(False)).alias("has_schools"),
                F.coalesce("has_employment", F.lit(False)).alias("has_employment"))
    )
    return flagged.where(~(F.col("has_schools") & F.col("has_employment")))
