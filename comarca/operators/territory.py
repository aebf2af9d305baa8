"""How employment shifts between departments, and how unevenly people, jobs and schools are spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULTS, Settings
from .normalise import employment_department_code


def employment_shift_share(records: DataFrame, year: int, base_year: int, settings: Settings = DEFAULTS) -> DataFrame:
    """Each department's change in employees, split into national growth, sector mix and a local rest.

    Records are summed per department and sector first; national figures come
    from these sums, so facts are read and shuffled once.
    """
    def employees(of: int):
        return F.coalesce(F.sum(F.when(F.col("anio") == of, F.col("empleo"))), F.lit(0))

    sums = records.where(F.col("anio").isin(year, base_year)).groupBy(
        employment_department_code("in_departamentos", settings).alias("department_id"),
        F.coalesce("letra", F.lit("")).alias("sector"),
    ).agg(employees(base_year).alias("base"), employees(year).alias("now"))
    everywhere = Window.partitionBy()  # over one row per sector
    growth = sums.groupBy("sector").agg(F.sum("base").alias("b"), F.sum("now").alias("n")).select(
        "sector",
        F.try_divide(F.col("n").cast("double"), "b").alias("sector_ratio"),
        F.try_divide(F.sum("n").over(everywhere).cast("double"), F.sum("b").over(everywhere)).alias("ratio"),
    )
    mix = F.col("base") * (F.col("sector_ratio") - F.col("ratio"))
    found = sums.join(growth, "sector").groupBy("department_id").agg(
        F.sum("base").alias("employees_base"), F.sum("now").alias("employees_year"),
        F.coalesce(F.sum(mix), F.lit(0.0)).alias("mix"), (F.max("ratio") - 1).alias("growth"))
    national = F.col("employees_base") * F.col("growth")
    change = F.col("employees_year") - F.col("employees_base")
    return found.select(
        "department_id", "employees_base", "employees_year",
        F.round(national, 6).alias("national_effect"),
        F.round(F.when(F.col("growth").isNotNull(), F.col("mix")), 6).alias("mix_effect"),
        F.round(change - national - F.col("mix"), 6).alias("local_effect"),
    )


def territorial_concentration(rates: DataFrame) -> DataFrame:
    """Gini coefficient of population, employees and schools over departments, and how few hold half.

    Works on one row per department, so its windows are bounded by the geography.
    """
    values = rates.select(
        *[F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(measure)
          for name, measure in (("pop_total", "population"), ("employees", "employees"), ("schools", "schools"))]
    ).unpivot([], ["population", "employees", "schools"], "measure", "value")
    own = Window.partitionBy("measure")
    largest_first = own.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    placed = values.select(
        "measure", "value", F.row_number().over(own.orderBy("value")).alias("place"),
        F.coalesce(F.sum("value").over(largest_first), F.lit(0)).alias("before"), F.sum("value").over(own).alias("all"))
    count = F.count(F.lit(1))
    # the differences of all ordered pairs, from each value's place in the order
    differences = F.sum((2 * F.col("place") - 1) * F.col("value")) - count * F.sum("value")
    return placed.groupBy("measure").agg(
        count.alias("departments"), F.sum("value").alias("total"),
        F.try_divide(differences.cast("double"), (count * F.sum("value")).cast("double")).alias("gini"),
        F.when(F.sum("value") > 0, F.count_if(2 * F.col("before") < F.col("all"))).alias("half_departments"),
    )
