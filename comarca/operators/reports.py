"""The five reports and the intermediate tables of the leading-activity report.

Fact tables (employment records, school register) grow with the data; the
departments table is bounded by the country's geography.  Every report
therefore aggregates facts per department (or per school) first, with
map-side partial aggregation, and only then joins the department rows.  The
joins never multiply fact rows, hot departments collapse to one row per task
before the shuffle, and the planner can broadcast the small side by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULTS, LEVEL_FLAGS, Settings
from ..functions.codes import code_prefix, flag_set, zero_pad
from .normalise import school_department_code
from .relational import keep_ties_at_max, rank_counted, with_position

LEVEL_COUNTS = (("kindergartens", "Jardin"), ("primaries", "Primaria"), ("secondaries", "Secundaria"))


def level_counts_by_department(schools: DataFrame, levels: DataFrame) -> DataFrame:
    """Level rows per department code as the schools-to-levels join would count them.

    Each (school, department) pair counts its school's level rows once per
    register row of the pair, exactly like joining the two tables, but both
    sides are aggregated per school first, so a school with many versions is
    a product of two counts instead of a product of rows.
    """
    per_school = levels.groupBy("school_id").agg(*[
        F.count(F.when(F.col("level") == label, 1)).alias(name) for name, label in LEVEL_COUNTS
    ])
    pairs = (
        schools.where(F.col("department_id").isNotNull() & F.col("school_id").isNotNull())
        .groupBy("school_id", "department_id").agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = pairs.join(per_school, "school_id")
    return joined.groupBy("department_id").agg(*[
        F.sum(F.col("_rows") * F.col(name)).alias(name) for name, _ in LEVEL_COUNTS
    ])


def registered_level_counts(register: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """What :func:`level_counts_by_department` gives, straight from the register in one pass.

    Rows and offered levels are counted together per (school, department);
    only these counts are summed over each school's departments.
    """
    mainstream = flag_set(settings.mainstream_flag)
    offered = {label: F.count_if(mainstream & flag_set(flag)) for flag, label in LEVEL_FLAGS}
    counted = register.groupBy(
        F.col("cueanexo").alias("school_id"), school_department_code("codigo_localidad", settings).alias("department_id"),
    ).agg(F.count(F.lit(1)).alias("_rows"), *[offered[label].alias(name) for name, label in LEVEL_COUNTS])
    school = Window.partitionBy("school_id")
    spread = counted.where("school_id IS NOT NULL").select(
        "department_id", *[(F.col("_rows") * F.sum(name).over(school)).alias(name) for name, _ in LEVEL_COUNTS])
    return spread.where("department_id IS NOT NULL").groupBy("department_id").agg(
        *[F.sum(name).alias(name) for name, _ in LEVEL_COUNTS])


def school_supply(departments: DataFrame, schools: DataFrame, levels: DataFrame) -> DataFrame:
    """The supply report from the schools and school levels tables."""
    return supply_report(departments, level_counts_by_department(schools, levels))


def supply_report(departments: DataFrame, per_department: DataFrame) -> DataFrame:
    """Mainstream schools per level beside each level's age-band population.

    One row per (province, department, three band populations); departments
    without schools give zeros.  ``position`` orders by province (NULL last),
    then primaries descending.
    """
    keys = ["province", "department", "pop_kindergarten", "pop_primary", "pop_secondary"]
    report = departments.join(per_department, "department_id", "left").groupBy(*keys).agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in LEVEL_COUNTS
    ])
    report = report.select(
        "province", "department", "kindergartens", "pop_kindergarten", "primaries", "pop_primary",
        "secondaries", "pop_secondary",
    )
    return with_position(report, "province", ("primaries", False))


def employees_by_department(employment: DataFrame) -> DataFrame:
    """Total employees per department code; NULL when every value is NULL."""
    return employment.groupBy("department_id").agg(F.sum("employees").alias("employees"))


def employment_report(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """Total employees per (province, department name); namesakes of a province merge.

    ``employees`` is NULL for departments without records.  ``position``
    orders by province (NULL last), then employees descending (NULL last).
    """
    totals = employees_by_department(employment)
    report = departments.join(totals, "department_id", "left").groupBy("province", "department").agg(
        F.sum("employees").alias("employees"))
    return with_position(report, "province", ("employees", False))


def exporters_by_gender(schools: DataFrame, departments: DataFrame, employment: DataFrame,
                        gender: str = DEFAULTS.women) -> DataFrame:
    """Registered schools per school department code, with population and women's exporting firms.

    Driven by the schools table, so unknown and NULL codes appear with NULL
    names, and departments without schools are absent.
    """
    school_counts = schools.groupBy("department_id").agg(F.count("school_id").alias("schools"))
    women = (
        employment.where(F.col("gender") == gender)
        .groupBy("department_id").agg(F.sum("exporters").alias("exporters"))
    )
    rows = (
        school_counts.join(departments.select("department_id", "province", "department", "pop_total"),
                           "department_id", "left")
        .join(women, "department_id", "left")
    )
    report = rows.groupBy("department_id", "province", "department", "pop_total", "exporters").agg(
        F.sum("schools").cast("long").alias("schools"))
    report = report.select("department_id", "province", "department", "exporters", "schools", "pop_total")
    return with_position(
        report, ("schools", False), ("exporters", False), "province", "department")


def department_employment_totals(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """Total employees per (known department code, province).

    A code listed twice in departments with one province counts its records
    twice, as the join of records to department rows does.
    """
    totals = employees_by_department(employment)
    joined = departments.select("department_id", "province").join(totals, "department_id")
    return joined.groupBy("department_id", "province").agg(F.sum("employees").alias("total_employees"))


def province_mean_employment(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """Mean employees per department of each province.

    The denominator counts every department of the province, with or without
    employment, so this is not the average of department totals.
    """
    totals = department_employment_totals(departments, employment)
    per_province = totals.where(F.col("province").isNotNull()).groupBy("province").agg(
        F.sum("total_employees").alias("province_employees"))
    counts = departments.where(F.col("province").isNotNull()).groupBy("province").agg(
        F.count_distinct("department_id").alias("departments"))
    return per_province.join(counts, "province").select(
        "province", "province_employees", "departments",
        F.try_divide(F.col("province_employees").cast("double"), F.col("departments").cast("double"))
        .alias("mean_employees"),
    )


def departments_above_province_mean(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """Department totals strictly above their province's mean; ties and NULLs drop."""
    totals = department_employment_totals(departments, employment)
    means = province_mean_employment(departments, employment).select("province", "mean_employees")
    return (
        totals.join(means, "province")
        .where(F.col("total_employees") > F.col("mean_employees"))
        .select("department_id", "province", "total_employees")
    )


def department_activity_employment(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """Employees per (province, department, code, activity) for known departments, over all genders."""
    per_activity = employment.groupBy("department_id", "activity_code").agg(
        F.sum("employees").alias("employees"))
    joined = departments.select("department_id", "province", "department").join(per_activity, "department_id")
    return joined.groupBy("province", "department", "department_id", "activity_code").agg(
        F.sum("employees").alias("employees"))


def activity_prefix(c) -> F.Column:
    """The 3-digit activity prefix: the code as text, zero-padded to 6, first 3 characters."""
    return code_prefix(zero_pad(F.col(c).cast("string"), 6), 3)


def leading_activity(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """For departments above their province's mean, the activity or tied activities employing most.

    The winner is chosen among 6-digit codes summed over genders and only
    then cut to its 3-digit prefix; ties are all kept and identical rows stay.
    """
    known = departments.where(F.col("province").isNotNull())
    above = departments_above_province_mean(known, employment).select("department_id", "province")
    per_activity = employment.groupBy("department_id", "activity_code").agg(F.sum("employees").alias("employees"))
    winners = keep_ties_at_max(
        per_activity.join(above, "department_id", "left_semi"), ["department_id"], "employees")
    # every department row of a winning code and province gets the activities, repeated rows included
    rows = known.join(above, ["department_id", "province"], "left_semi").join(winners, "department_id")
    return rows.select(
        "province", "department", activity_prefix("activity_code").alias("activity_prefix"), "employees")


def exporter_ranking(departments: DataFrame, employment: DataFrame, min_exporters: int = 0,
                     numbered: bool = True) -> DataFrame:
    """Rank employment fact rows with more than ``min_exporters`` exporting firms within their province.

    One row per joined fact row, not per department.  Ranks leave gaps after
    ties; a NULL province is its own partition.  Facts are counted per
    department code and number of exporters first; only these counts are
    joined, ranked and shuffled, and each is written out as its rows at the end.
    """
    counts = employment.where(F.col("exporters") > F.lit(min_exporters)).groupBy("department_id", "exporters").agg(
        F.count(F.lit(1)).alias("_rows"))
    counted = (
        counts.join(departments.select("department_id", "province", "department"), "department_id")
        .groupBy("province", "department", "exporters").agg(F.sum("_rows").alias("_rows"))
    )
    ranked = rank_counted(counted, "province", "exporters", ["department"], "_rows", "province_rank")
    return ranked if numbered else ranked.drop("position")
