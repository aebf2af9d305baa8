"""What school planning asks: how many schools will be needed, and what their number follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import AGE_BANDS, DEFAULTS, LEVEL_FLAGS, Settings
from .census import census_populations
from .normalise import school_department_code, school_levels


def school_age_projection(cells: DataFrame, register: DataFrame, years: int = 3,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """School-age population per department and level now and in ``years`` years, and the schools it will need.

    Everyone is taken to stay and grow older.  ``population_then`` is NULL if
    that would need people not yet born.  ``schools`` counts distinct schools
    with a register row in the department that offers the level, and
    ``schools_needed`` keeps today's children per school; it is NULL where
    there are no children today.  Register rows are counted per (department,
    level) before they meet the census.
    """
    later = [(f"{name}_then", low - years, high - years) for name, low, high in AGE_BANDS]
    people = census_populations(cells, settings, bands=(*AGE_BANDS, *later))
    sums = people.groupBy("department_id").agg(*[F.sum(name).alias(name) for name, _, _ in (*AGE_BANDS, *later)])
    by_level = sums.select("department_id", F.inline(F.array(*[
        F.struct(
            F.lit(level).alias("level"), F.col(name).alias("population_now"),
            (F.col(f"{name}_then") if years <= low else F.lit(None).cast("long")).alias("population_then"))
        for (name, low, _), (_, level) in zip(AGE_BANDS, LEVEL_FLAGS)
    ])))
    place = F.struct("cueanexo", school_department_code("codigo_localidad", settings).alias("department_id"))
    schools = school_levels(register, settings, key=place.alias("at")).groupBy("at.department_id", "level").agg(
        F.count_distinct("at.cueanexo").alias("schools"))
    joined = by_level.join(schools, ["department_id", "level"], "left").na.fill(0, ["schools"])
    return joined.select(
        "department_id", "level", "population_now", "population_then", "schools",
        F.try_divide(F.col("schools").cast("double") * F.col("population_then"), F.col("population_now"))
        .alias("schools_needed"),
    )


def school_supply_drivers(rates: DataFrame) -> DataFrame:
    """How far the number of schools per department follows its population and its employment.

    Fits schools on both by least squares over the rows where all three are
    known, in one aggregation: the fit follows from the three correlations.
    Per driver: its ``coefficient``, the same in standard deviations (``beta``),
    the share of variance it explains alone, and what it adds to the other.
    These are NULL for fewer than four rows, for a constant column, and when
    the drivers lie on one line.
    """
    drivers = {"population": "pop_total", "employment": "employees"}
    points = rates.select(*[F.col(c).cast("double").alias(c) for c in ("schools", *drivers.values())]).dropna()

    def correlation(a: str, b: str):
        return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))

    found = points.agg(
        F.count(F.lit(1)).alias("n"), correlation("pop_total", "employees").alias("between"),
        *[F.stddev_pop(c).alias(f"{c}_deviation") for c in points.columns],
        *[correlation("schools", c).alias(f"{c}_with") for c in drivers.values()],
    )
    apart = 1 - F.col("between") * F.col("between")
    fits = (F.col("n") >= 4) & (apart > 1e-12)
    for column in points.columns:
        fits = fits & (F.col(f"{column}_deviation") > 0)

    def row(driver: str, own: str, other: str):
        alone = F.col(f"{own}_with")
        beyond = alone - F.col(f"{other}_with") * F.col("between")
        beta = F.try_divide(beyond, apart)
        values = {
            "coefficient": F.try_divide(beta * F.col("schools_deviation"), F.col(f"{own}_deviation")),
            "beta": beta, "r2_alone": alone * alone, "r2_added": F.try_divide(beyond * beyond, apart),
        }
        return F.struct(F.lit(driver).alias("driver"), "n", *[F.when(fits, v).alias(k) for k, v in values.items()])

    return found.select(F.inline(F.array(
        row("population", "pop_total", "employees"), row("employment", "employees", "pop_total"))))
