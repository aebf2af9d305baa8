"""What a department's neighbours say about it: clusters of employment and regions for planning.

Works on tables with one row per department, which the country's geography
bounds; facts are summed per department before they get here.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ..session import shared_root
from .corridors import neighbours, smallest_reachable
from .reports import employees_by_department

#: Random deals that a probability is estimated from; its standard error is below 0.0016.
DEALS = 100_000


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("other", "in1")).toDF("in1", "other").distinct()


def dealt_sums(values: np.ndarray, count: int, deals: int, rng: np.random.Generator) -> np.ndarray:
    """Sums of ``count`` different members of ``values``, drawn at random ``deals`` times."""
    if 2 * count > len(values):  # what is left over is drawn instead
        return values.sum() - dealt_sums(values, len(values) - count, deals, rng)
    if count > 25:  # draws would repeat too often
        return np.array([rng.permutation(values)[:count].sum() for _ in range(deals)])
    drawn = rng.integers(len(values), size=(deals, count))
    while True:
        ordered = np.sort(drawn, axis=1)
        again = np.flatnonzero((ordered[:, 1:] == ordered[:, :-1]).any(axis=1))
        if not len(again):
            return values[drawn].sum(axis=1)
        drawn[again] = rng.integers(len(values), size=(len(again), count))


@F.pandas_udf(StructType().add("p_high", DoubleType()).add("p_low", DoubleType()))
def chances(name: pd.Series, own: pd.Series, near: pd.Series, near_sum: pd.Series, every: pd.Series) -> pd.DataFrame:
    """How likely neighbours drawn at random from all others have at least, and at most, this sum."""
    found = []
    for code, value, count, total, values in zip(name, own, near, near_sum, every):
        if not count:
            found.append((None, None))
            continue
        values = np.sort(np.asarray(values, np.int64))
        others = np.delete(values, np.searchsorted(values, value))
        sums = dealt_sums(others, int(count), DEALS, np.random.default_rng(zlib.crc32(code.encode())))
        found.append(((sums >= total).mean(), (sums <= total).mean()))
    return pd.DataFrame(found, columns=["p_high", "p_low"], dtype="float64")


def employment_hot_spots(projected: DataFrame, employment: DataFrame, tolerance: float = 400.0,
                         significant: float = 0.05) -> DataFrame:
    """Each department with its neighbours' mean employees and how likely chance alone would give such a mean.

    ``projected`` has the outlines in metres; departments at most ``tolerance``
    apart are neighbours.  ``p_high`` and ``p_low`` compare their mean with deals
    of all other departments' employees at random, seeded by the department's
    code.  A ``spot`` is ``hot`` if the department is above the mean and its
    neighbours significantly high, and a ``desert`` if both are low.
    """
    shared_root(projected.sparkSession)
    totals = employees_by_department(employment).withColumnRenamed("department_id", "in1")
    staffed = projected.select("in1", "geometry").join(totals, "in1", "left").na.fill(0, ["employees"]).checkpoint()
    people = staffed.select("in1", "employees")
    links = _both_ways(neighbours(staffed, tolerance))
    near = links.join(people.withColumnsRenamed({"in1": "other"}), "other").groupBy("in1").agg(
        F.count(F.lit(1)).alias("neighbours"), F.sum("employees").alias("near_sum"))
    everyone = Window.partitionBy()  # over one row per department
    rows = people.join(near, "in1", "left").na.fill(0, ["neighbours"]).select(
        "*", F.collect_list("employees").over(everyone).alias("every"), F.avg("employees").over(everyone).alias("mean"))
    dealt = rows.repartition(32, "in1").withColumn("p", chances("in1", "employees", "neighbours", "near_sum", "every"))
    return dealt.select(
        "in1", "employees", "neighbours", F.try_divide("near_sum", "neighbours").alias("neighbour_mean"), "p.p_high", "p.p_low",
        F.when((F.col("employees") > F.col("mean")) & (F.col("p.p_high") <= significant), "hot")
        .when((F.col("employees") < F.col("mean")) & (F.col("p.p_low") <= significant), "desert").alias("spot"))


def join_small_regions(departments: pd.DataFrame, minimum: int) -> pd.DataFrame:
    """The regions of one connected group of departments: in1, pupils, links and afterwards ``region``."""
    pupils = dict(zip(departments["in1"], departments["pupils"].astype(int)))
    members = {name: [name] for name in pupils}
    near = {name: set(others) for name, others in zip(departments["in1"], departments["links"])}
    while True:
        small = [name for name in members if pupils[name] < minimum and near[name]]
        if not small:
            break
        first = min(small, key=lambda name: (pupils[name], name))
        second = min(near[first], key=lambda name: (pupils[name], name))
        kept, gone = min(first, second), max(first, second)
        members[kept] += members.pop(gone)
        pupils[kept] += pupils.pop(gone)
        for other in near.pop(gone):
            near[other].discard(gone)
            if other != kept:
                near[other].add(kept)
                near[kept].add(other)
    region = {member: name for name, all_members in members.items() for member in all_members}
    return departments.assign(region=departments["in1"].map(region))[["in1", "pupils", "region"]]


def planning_regions(projected: DataFrame, departments: DataFrame, minimum: int = 20_000, tolerance: float = 400.0) -> DataFrame:
    """Neighbouring departments joined into regions with at least ``minimum`` school-age inhabitants.

    The smallest region below the minimum joins its smallest neighbour, until
    none below it has a neighbour left; the smaller name wins ties and names the
    region.  Each connected part of the country is worked out by itself.
    """
    shared_root(projected.sparkSession)
    bands = F.col("pop_kindergarten") + F.col("pop_primary") + F.col("pop_secondary")
    sums = departments.groupBy(F.col("department_id").alias("in1")).agg(F.sum(bands).alias("pupils"))
    outlines = projected.select("in1", "geometry").checkpoint()
    links = _both_ways(neighbours(outlines, tolerance)).checkpoint()
    parts = smallest_reachable(outlines.select("in1"), links)
    rows = outlines.select("in1").join(sums, "in1", "left").na.fill(0, ["pupils"]).join(parts, "in1").join(
        links.groupBy("in1").agg(F.collect_list("other").alias("links")), "in1", "left")
    rows = rows.withColumn("links", F.coalesce("links", F.array().cast("array<string>")))
    joined = rows.groupBy("corridor").applyInPandas(
        lambda part: join_small_regions(part, minimum), "in1 string, pupils bigint, region string")
    region = Window.partitionBy("region")
    return joined.select("*", F.count(F.lit(1)).over(region).alias("region_departments"),
                         F.sum("pupils").over(region).alias("region_pupils"))
