"""The tables behind the charts: province totals, school distributions, rates and shares.

Display order becomes a ``position`` column.  Fact tables are aggregated
per department or per activity before any join, so the joins and windows
here work on tables bounded by the geography or the activity catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULTS
from ..functions.text import format_millions, format_percent, rate_per, ratio, title_case, wrap_text
from .relational import with_position
from .reports import LEVEL_COUNTS, employees_by_department


def employment_by_province(departments: DataFrame, employment: DataFrame) -> DataFrame:
    """Employees per province, largest first, with a millions label.

    Records of unknown departments fall into a NULL province, so the column
    sums to total employment.
    """
    per_department = employment.groupBy("department_id").agg(F.sum("employees").alias("employees"))
    joined = per_department.join(departments.select("department_id", "province"), "department_id", "left")
    totals = joined.groupBy("province").agg(F.sum("employees").alias("employees"))
    totals = totals.select("province", "employees", format_millions("employees").alias("label"))
    return with_position(totals, ("employees", False), "province")


def population_vs_schools(supply: DataFrame) -> DataFrame:
    """Three (level, population, schools) points per school-supply report row."""
    points = F.array(
        F.struct(F.lit("Jardin").alias("level"), F.col("pop_kindergarten").alias("population"),
                 F.col("kindergartens").alias("schools")),
        F.struct(F.lit("Primaria").alias("level"), F.col("pop_primary").alias("population"),
                 F.col("primaries").alias("schools")),
        F.struct(F.lit("Secundaria").alias("level"), F.col("pop_secondary").alias("population"),
                 F.col("secondaries").alias("schools")),
    )
    return supply.select("province", "department", F.inline(points))


def population_per_school(points: DataFrame) -> DataFrame:
    """School-age population per mainstream school of each level; NULL without schools."""
    return points.select("*", ratio("population", "schools").alias("population_per_school"))


def school_level_gaps(per_school: DataFrame, percentile: float = 0.9) -> DataFrame:
    """Departments short of mainstream schools at a level, against the national spread.

    For each level the exact ``percentile`` (linear interpolation) of
    population per school is taken over the departments that have schools
    at that level.  A row is kept when its population per school lies
    strictly above that threshold (``gap`` = ``above_percentile``) or when
    school-age population has no school at all (``gap`` = ``no_school``).
    The percentile is a window per level over department rows, which the
    geography bounds, so the input is computed once.
    """
    # percentile skips NULLs, so departments without schools do not move the threshold.
    threshold = F.percentile("population_per_school", F.lit(percentile)).over(Window.partitionBy("level"))
    gap = (
        F.when((F.col("schools") == 0) & (F.col("population") > 0), F.lit("no_school"))
        .when(F.col("population_per_school") > F.col("threshold"), F.lit("above_percentile"))
    )
    rated = per_school.select("*", threshold.alias("threshold")).select("*", gap.alias("gap"))
    return rated.where(F.col("gap").isNotNull()).select(
        "province", "department", "level", "population", "schools", "population_per_school", "threshold", "gap")


def school_counts(supply: DataFrame) -> DataFrame:
    """Mainstream level count per report row: a school counts once per level offered."""
    total = sum((F.col(name) for name, _ in LEVEL_COUNTS[1:]), F.col(LEVEL_COUNTS[0][0]))
    return supply.select("province", total.cast("long").alias("school_count"))


def school_medians(supply: DataFrame) -> DataFrame:
    """Exact median school count per province, smallest first."""
    medians = school_counts(supply).groupBy("province").agg(
        F.median("school_count").cast("double").alias("median"))
    return with_position(medians, "median", "province")


def box_summary(df: DataFrame, group: str, value: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outliers of ``value`` per ``group`` (NULL group included).

    Quartiles interpolate linearly at p * (n - 1).  Whiskers reach the
    furthest values within ``whisker`` interquartile ranges of the box;
    outliers are the values beyond them, ascending, repeats kept.  Each
    group's values are one department count per row, so the exact
    percentile's per-group buffer is bounded by the departments of a province.
    The quartiles are a window over the group, so the input is computed once
    and the final aggregation reuses the window's partitioning.
    """
    in_group = Window.partitionBy(group)
    quartiles = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(in_group)
    rows = df.select(group, value, quartiles.alias("_q")).select(
        group, value, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q2"), F.col("_q")[2].alias("q3"))
    joined = rows.select(
        "*", (F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("_hi"))
    inside = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    return joined.groupBy(group).agg(
        F.first("q1").alias("q1"), F.first("q2").alias("q2"), F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col(value))).cast("long").alias("whisker_low"),
        F.max(F.when(inside, F.col(value))).cast("long").alias("whisker_high"),
        F.sort_array(F.collect_list(F.when(~inside, F.col(value).cast("long")))).alias("outliers"),
    )


def school_box_summary(supply: DataFrame) -> DataFrame:
    """Box-plot summary of school counts per department within each province."""
    return box_summary(school_counts(supply), "province", "school_count")


def approx_box_summary(supply: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of school counts per province, for very many departments.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy of n), so the cost does not grow with a province's size.
    """
    counts = school_counts(supply)
    q = F.percentile_approx("school_count", [0.25, 0.5, 0.75], accuracy)
    summary = counts.groupBy("province").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return summary.select(
        "province", "n", F.col("_q")[0].cast("long").alias("q1"), F.col("_q")[1].cast("long").alias("q2"),
        F.col("_q")[2].cast("long").alias("q3"))


def per_capita_rates(departments: DataFrame, employment: DataFrame, schools: DataFrame) -> DataFrame:
    """Employees and registered schools per thousand inhabitants, one row per department row.

    Both facts are aggregated per department before the joins, so they never
    multiply each other; a missing side gives NULL, not 0.
    """
    employees = employees_by_department(employment)
    school_totals = (
        schools.where(F.col("school_id").isNotNull())
        .groupBy("department_id").agg(F.count(F.lit(1)).alias("schools"))
    )
    joined = (
        departments.select("department_id", "pop_total")
        .join(employees, "department_id", "left")
        .join(school_totals, "department_id", "left")
    )
    return joined.select(
        "department_id", "pop_total", "employees", "schools",
        rate_per("employees", "pop_total").alias("employees_per_1000"),
        rate_per("schools", "pop_total").alias("schools_per_1000"),
    )


def linear_fit_columns(x: str, y: str) -> list:
    """Aggregates of the least-squares line of ``y`` on ``x``: n, slope, intercept, r2.

    Slope, intercept and r2 are NULL for fewer than two points or a constant
    ``x``; r2 is also NULL for a constant ``y``.
    """
    flat_x = F.var_pop(x) == 0
    return [
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        F.when(flat_x, F.lit(None)).otherwise(F.regr_slope(F.col(y), F.col(x))).cast("double").alias("slope"),
        F.when(flat_x, F.lit(None)).otherwise(F.regr_intercept(F.col(y), F.col(x))).cast("double")
        .alias("intercept"),
        F.when(flat_x | (F.var_pop(y) == 0), F.lit(None)).otherwise(F.regr_r2(F.col(y), F.col(x)))
        .cast("double").alias("r2"),
    ]


def rates_linear_fit(rates: DataFrame) -> DataFrame:
    """One least-squares line of employees per thousand on schools per thousand."""
    points = rates.where(F.col("employees_per_1000").isNotNull() & F.col("schools_per_1000").isNotNull())
    return points.agg(*linear_fit_columns("schools_per_1000", "employees_per_1000"))


def rates_linear_fit_by_province(rates: DataFrame, departments: DataFrame) -> DataFrame:
    """The same line fitted separately within each province (NULL province its own group)."""
    points = rates.where(F.col("employees_per_1000").isNotNull() & F.col("schools_per_1000").isNotNull())
    joined = points.join(departments.select("department_id", "province"), "department_id")
    return joined.groupBy("province").agg(*linear_fit_columns("schools_per_1000", "employees_per_1000"))


def top_by_employment_rate(rates: DataFrame, k: int = DEFAULTS.top_k) -> DataFrame:
    """The ``k`` departments with most employees per thousand inhabitants.

    A top-k sort: each task keeps its best ``k`` rows, so only k rows per
    task ever travel.
    """
    order = [F.desc("employees_per_1000"), F.asc("department_id"), F.asc_nulls_last("pop_total")]
    top = (
        rates.where(F.col("employees_per_1000").isNotNull())
        .select("department_id", "pop_total", "employees_per_1000")
        .orderBy(*order).limit(k)
    )
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("position", "department_id", "pop_total", "employees_per_1000")


def _women_and_total(employment: DataFrame, keys: list[str], gender: str) -> DataFrame:
    return employment.groupBy(*keys).agg(
        F.sum(F.when(F.col("gender") == gender, F.col("employees")).otherwise(F.lit(0))).alias("women"),
        F.sum("employees").alias("employees"),
    )


def gender_share_by_sector(employment: DataFrame, activities: DataFrame,
                           gender: str = DEFAULTS.women, width: int = DEFAULTS.label_width) -> DataFrame:
    """Women's share of employees per catalogued sector, largest first, with a display label.

    Employment is summed per activity code before meeting the catalogue, and
    labels are built only for the aggregated sector rows.
    """
    per_activity = _women_and_total(employment, ["activity_code"], gender)
    joined = per_activity.join(activities.select("activity_code", "sector"), "activity_code")
    shares = joined.groupBy("sector").agg(
        ratio(F.sum("women"), F.sum("employees")).alias("share"))
    shares = shares.select("sector", "share", wrap_text(title_case("sector"), width).alias("label"))
    return with_position(shares, ("share", False), "sector")


def national_share(employment: DataFrame, gender: str = DEFAULTS.women) -> DataFrame:
    """One row: the women's share of all employees, catalogued or not, and its percentage label."""
    totals = employment.agg(
        F.sum(F.when(F.col("gender") == gender, F.col("employees")).otherwise(F.lit(0))).alias("women"),
        F.sum("employees").alias("employees"),
    )
    share = ratio("women", "employees")
    return totals.select(share.alias("share"), format_percent(share).alias("label"))


def share_extremes(employment: DataFrame, activities: DataFrame, k: int = DEFAULTS.extremes_k,
                   gender: str = DEFAULTS.women, width: int = DEFAULTS.label_width) -> DataFrame:
    """The k sectors with the highest and the k with the lowest women's share, reversed.

    The sector shares are ordered (share descending, NULL last, then sector);
    the first k and the last k are concatenated and the list reversed, so
    with fewer than 2k sectors some appear twice.  The national share,
    uncatalogued activities included, stands on every row.
    """
    per_activity = _women_and_total(employment, ["activity_code"], gender)
    everything = Window.partitionBy()
    per_activity = per_activity.select(
        "*", ratio(F.sum("women").over(everything), F.sum("employees").over(everything)).alias("national_share"))
    joined = per_activity.join(activities.select("activity_code", "sector"), "activity_code")
    shares = joined.groupBy("sector").agg(
        ratio(F.sum("women"), F.sum("employees")).alias("share"),
        F.max("national_share").alias("national_share"))
    ordered = Window.orderBy(F.desc_nulls_last("share"), F.asc("sector"))
    ranked = shares.select("*", F.row_number().over(ordered).alias("_r"), F.count(F.lit(1)).over(everything).alias("_n"))
    m = F.least(F.lit(k), F.col("_n"))
    top = ranked.where(F.col("_r") <= m).select("*", F.col("_r").alias("_i"))
    bottom = ranked.where(F.col("_r") > F.col("_n") - m).select(
        "*", (m + F.col("_r") - (F.col("_n") - m)).alias("_i"))
    listed = top.unionByName(bottom)
    return listed.select(
        (F.lit(2) * m - F.col("_i") + 1).cast("int").alias("position"), "sector",
        wrap_text(title_case("sector"), width).alias("label"), "share", "national_share")


def gender_share_by_department(departments: DataFrame, employment: DataFrame,
                               gender: str = DEFAULTS.women) -> DataFrame:
    """Women's share of employees per known department."""
    per_department = _women_and_total(employment, ["department_id"], gender)
    joined = departments.select("department_id", "province", "department").join(per_department, "department_id")
    grouped = joined.groupBy("department_id", "province", "department").agg(
        F.sum("employees").alias("employees"), F.coalesce(F.sum("women"), F.lit(0)).cast("long").alias("women"))
    return grouped.select("*", ratio("women", "employees").alias("share"))
