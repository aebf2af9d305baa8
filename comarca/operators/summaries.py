"""Totals per province, department, sector, year and level.

Facts are summed per department (and activity, year or level) first;
province names arrive through a join with the bounded departments table.
A left join keeps unknown codes as a NULL province of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULTS, LEVEL_FLAGS, Settings
from ..functions.codes import flag_set
from ..functions.text import ratio
from .normalise import employment_department_code, offered_levels, school_department_code
from .reports import activity_prefix


def _women(value: str, gender: str):
    return F.sum(F.when(F.col("gender") == gender, F.col(value)))


def employment_by_activity_prefix(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """Employees and fact rows per (province, 3-digit activity prefix) in the report year."""
    per_department = employment.groupBy("department_id", activity_prefix("activity_code").alias("activity_prefix")).agg(
        F.sum("employees").alias("employees"), F.count(F.lit(1)).alias("rows"))
    joined = per_department.join(departments.select("department_id", "province"), "department_id", "left")
    return joined.groupBy("province", "activity_prefix").agg(
        F.sum("employees").alias("employees"), F.sum("rows").cast("long").alias("rows"))


def employment_by_sector_gender(employment: DataFrame, activities: DataFrame) -> DataFrame:
    """Employees, establishments and exporting firms per catalogued sector and gender."""
    per_activity = employment.groupBy("activity_code", "gender").agg(
        F.sum("employees").alias("employees"), F.sum("establishments").alias("establishments"),
        F.sum("exporters").alias("exporters"))
    joined = per_activity.join(activities.select("activity_code", "sector"), "activity_code")
    return joined.groupBy("sector", "gender").agg(
        F.sum("employees").alias("employees"), F.sum("establishments").alias("establishments"),
        F.sum("exporters").alias("exporters"))


def schools_by_sector(schools: DataFrame) -> DataFrame:
    """Register rows and distinct schools per department code and management sector."""
    return schools.groupBy("department_id", "school_sector").agg(
        F.count(F.lit(1)).alias("schools"), F.count_distinct("school_id").alias("distinct_schools"))


def level_counts_by_province(departments: DataFrame, register: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Mainstream level rows and distinct schools per province and level.

    A school's level rows count for each of its register rows.  Both are
    counted per school in one pass over the register, so only these counts meet.
    """
    levels = F.when(flag_set(settings.mainstream_flag), offered_levels())
    counted = register.select(
        F.col("cueanexo").alias("school_id"), school_department_code("codigo_localidad", settings).alias("department_id"),
        *[F.coalesce(F.array_contains(levels, level), F.lit(False)).cast("int").alias(level) for _, level in LEVEL_FLAGS],
    ).where("school_id is not null").groupBy("school_id", "department_id").agg(
        F.count(F.lit(1)).alias("_schools"), *[F.sum(level).alias(level) for _, level in LEVEL_FLAGS])
    schools = counted.groupBy("school_id").agg(
        F.collect_list(F.struct("department_id", "_schools")).alias("_places"),
        F.array(*[F.struct(F.lit(level).alias("level"), F.sum(level).alias("_levels")) for _, level in LEVEL_FLAGS]).alias("_offers"))
    pairs = schools.select("school_id", "_offers", F.inline("_places")).select(
        "school_id", "department_id", "_schools", F.inline("_offers")).where("_levels > 0")
    joined = pairs.join(departments.select("department_id", "province"), "department_id", "left")
    return joined.groupBy("province", "level").agg(
        F.sum(F.col("_levels") * F.col("_schools")).cast("long").alias("level_rows"),
        F.count_distinct("school_id").alias("schools"))


def province_department_counts(departments: DataFrame) -> DataFrame:
    """Distinct departments and census population per province (NULL province included)."""
    return departments.groupBy("province").agg(
        F.count_distinct("department_id").alias("departments"), F.sum("pop_total").alias("pop_total"))


def population_bands_by_province(departments: DataFrame) -> DataFrame:
    """School-age and total population per province, and the school-age share."""
    sums = departments.groupBy("province").agg(
        *[F.sum(c).alias(c) for c in ("pop_kindergarten", "pop_primary", "pop_secondary", "pop_total")])
    school_age = F.col("pop_kindergarten") + F.col("pop_primary") + F.col("pop_secondary")
    return sums.select("*", ratio(school_age, "pop_total").alias("school_age_share"))


def establishments_by_department(employment: DataFrame, gender: str = DEFAULTS.women) -> DataFrame:
    """Fact rows, employees, establishments and exporting firms per department code, unknown codes kept."""
    return employment.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("employees").alias("employees"),
        F.sum("establishments").alias("establishments"), F.sum("exporters").alias("exporters"),
        _women("exporters", gender).alias("women_exporters"))


def employment_trend_by_year(departments: DataFrame, records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Employees and women's employees per province and year, over every published year."""
    coded = records.select(
        employment_department_code("in_departamentos", settings).alias("department_id"), "anio",
        F.col("genero").alias("gender"), F.col("empleo").alias("employees"))
    per_department = coded.groupBy("department_id", "anio").agg(
        F.sum("employees").alias("employees"), _women("employees", settings.women).alias("women_employees"))
    joined = per_department.join(departments.select("department_id", "province"), "department_id", "left")
    return joined.groupBy("province", "anio").agg(
        F.sum("employees").alias("employees"), F.sum("women_employees").alias("women_employees"))


def approx_distinct_schools(register: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Register rows and an estimate of distinct schools per jurisdiction.

    A HyperLogLog++ sketch of fixed size per group: the estimate's relative
    standard error is ``relative_error`` however large a jurisdiction grows.
    """
    return register.groupBy("jurisdiccion").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("cueanexo", relative_error).alias("distinct_schools"))


def employment_change_by_department(departments: DataFrame, records: DataFrame, year: int,
                                    settings: Settings = DEFAULTS) -> DataFrame:
    """Employees per known department in ``year`` and the year before, with the change.

    Both years are summed per department code in one pass over the records
    (only the two years are read), then joined to the bounded departments
    table.  ``change`` is NULL when either year is missing; ``relative_change``
    is also NULL when the earlier year is 0.
    """
    coded = records.where(F.col("anio").isin(year - 1, year)).select(
        employment_department_code("in_departamentos", settings).alias("department_id"), "anio", "empleo")
    per_department = coded.groupBy("department_id").agg(
        F.sum(F.when(F.col("anio") == year - 1, F.col("empleo"))).alias("previous_employees"),
        F.sum(F.when(F.col("anio") == year, F.col("empleo"))).alias("employees"))
    joined = departments.select("department_id", "province", "department").join(per_department, "department_id")
    change = F.col("employees") - F.col("previous_employees")
    return joined.select(
        "department_id", "province", "department", "previous_employees", "employees", change.alias("change"),
        ratio(change, "previous_employees").alias("relative_change"))


def sector_concentration(departments: DataFrame, employment: DataFrame, activities: DataFrame) -> DataFrame:
    """How concentrated each province's catalogued employment is across sectors.

    Per province: catalogued ``employees``, the number of ``sectors`` with
    employees, ``hhi`` (the Herfindahl index: the sum over sectors of the
    squared share of the province's employees, 1 for a single sector), and
    the ``largest_sector`` with its ``largest_share`` (ties go to the first
    sector name).  Uncatalogued activities drop out; unknown departments form
    a NULL province.  Facts are summed per (department, activity) before
    meeting the catalogue and the departments, so only that bounded table is
    joined and the province step works on at most provinces x sectors rows.
    """
    per_activity = employment.groupBy("department_id", "activity_code").agg(F.sum("employees").alias("employees"))
    catalogued = per_activity.join(activities.select("activity_code", "sector"), "activity_code")
    located = catalogued.join(departments.select("department_id", "province"), "department_id", "left")
    per_sector = located.groupBy("province", "sector").agg(F.sum("employees").alias("employees")) \
        .where(F.col("employees").isNotNull())
    total = F.sum("employees")
    return per_sector.groupBy("province").agg(
        total.cast("long").alias("employees"),
        F.count_if(F.col("employees") > 0).cast("long").alias("sectors"),
        ratio(F.sum(F.col("employees").cast("double") * F.col("employees").cast("double")),
              total.cast("double") * total.cast("double")).alias("hhi"),
        F.min_by("sector", F.struct((-F.col("employees")).alias("e"), F.col("sector").alias("s")))
        .alias("largest_sector"),
        ratio(F.max("employees"), total).alias("largest_share"),
    )
