"""Placing register rows by the names written in them when their codes are missing or wrong."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..config import DEFAULTS, Settings
from ..functions.codes import code_prefix
from .normalise import school_department_code


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without case, accents and white space, for comparison."""

    def plain(name):
        if name is None:
            return None
        letters = unicodedata.normalize("NFD", name.lower())
        return "".join(c for c in letters if not unicodedata.category(c).startswith("M") and not c.isspace())

    return names.map(plain)


def locality_code_suggestions(register: DataFrame, departments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The likeliest department of register rows without a known one, by the department name written in them.

    One row per (jurisdiccion, departamento) of these rows.  A jurisdiction's
    province is the one most of its well-coded rows lie in.  ``distance`` is the
    smallest number of edited characters to the name of one of that province's
    departments; ``department_id`` is NULL if several are equally near.  Both are
    NULL if more than a quarter of the name would have to change.

    The register is counted per place and code in one pass; only the different
    names of broken rows are compared, each with the departments of one province.
    """
    known = departments.select("department_id", "department").where(F.col("department_id").isNotNull())
    valid = known.select("department_id", F.lit(True).alias("known")).distinct()
    code = school_department_code("codigo_localidad", settings).alias("department_id")
    counted = register.groupBy("jurisdiccion", "departamento", code).agg(F.count(F.lit(1)).alias("rows"))
    counted = counted.join(valid, "department_id", "left")

    votes = counted.where("known").groupBy("jurisdiccion", code_prefix("department_id", 2).alias("province")).agg(
        F.sum("rows").alias("votes"))
    provinces = votes.groupBy("jurisdiccion").agg(F.min_by("province", F.struct(-F.col("votes"), "province")).alias("province"))
    broken = counted.where("known is null").groupBy("jurisdiccion", "departamento").agg(F.sum("rows").alias("rows"))
    broken = broken.withColumn("written", plain_name("departamento"))
    names = known.distinct().select(
        code_prefix("department_id", 2).alias("province"), F.col("department_id").alias("near"),
        plain_name("department").alias("name"))
    edits = F.levenshtein("written", "name").alias("edits")
    compared = broken.join(provinces, "jurisdiccion").join(names, "province").select("jurisdiccion", "departamento", "written", "near", edits)
    nearest = Window.partitionBy("jurisdiccion", "departamento")
    best = compared.where(F.col("edits") * 4 <= F.length("written")).withColumn("distance", F.min("edits").over(nearest)) \
        .where(F.col("edits") == F.col("distance")).groupBy("jurisdiccion", "departamento").agg(
            F.min("distance").alias("distance"), F.min("near").alias("first"), F.max("near").alias("last"))
    best = best.withColumnsRenamed({"jurisdiccion": "_jurisdiction", "departamento": "_department"})
    same = F.col("jurisdiccion").eqNullSafe(F.col("_jurisdiction")) & F.col("departamento").eqNullSafe(F.col("_department"))
    return broken.join(best, same, "left").select(
        "jurisdiccion", "departamento", "rows", "distance",
        F.when(F.col("first") == F.col("last"), F.col("first")).alias("department_id"))
