"""Geometry jobs over the department outlines of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULTS, Settings
from ..functions.codes import code_prefix
from ..operators import corridors, datasets, neighbourhoods, spatial, topology
from ..sources.sinks import write_table
from ..tables import RegionalTables
from .common import output_path

# Snapping tolerance in degrees: about 400 m at these latitudes.
GAP_TOLERANCE_DEGREES = 0.004


def _t(spark, folder, settings=DEFAULTS):
    return RegionalTables(spark, folder, settings)


def _rates(t: RegionalTables) -> DataFrame:
    return datasets.per_capita_rates(t.departments, t.employment, t.schools)


def outline_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Department polygons as a geometry table: consistent winding, coordinate system 4326."""
    table = spatial.outline_table(_t(spark, folder).department_outlines)
    return write_table(table, output_path(spark, "outlines", folder, output))


def department_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Planar area and area-weighted centroid of each polygon in degrees."""
    return spatial.centroids(_t(spark, folder).department_outlines)


def continental_departments(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Whole polygons whose centroid lies north of the cut-off latitude."""
    outlines = _t(spark, folder, settings).department_outlines
    return spatial.continental(outlines, settings.min_centroid_y).select("in1", "nam", "geometry")


def _projected(t: RegionalTables) -> DataFrame:
    kept = spatial.continental(t.department_outlines, t.settings.min_centroid_y).select("in1", "geometry")
    return spatial.reproject(kept)


def reproject_outlines(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Continental polygons in EPSG:5346 metres."""
    return _projected(_t(spark, folder, settings))


def outline_metrics(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every polygon with its department's population, employees, schools and rates, by code."""
    t = _t(spark, folder, settings)
    joined = spatial.attach_metrics(t.department_outlines.select("in1"), _rates(t))
    return joined.select("in1", "pop_total", "employees", "schools", "employees_per_1000", "schools_per_1000")


def employment_map(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Continental departments in metres with employee totals, capped colour value and no-data flag."""
    t = _t(spark, folder, settings)
    return spatial.map_dataset(_projected(t), _rates(t), "employees", settings.employment_cap)


def school_map(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Continental departments in metres with registered school totals, capped colour value and no-data flag."""
    t = _t(spark, folder, settings)
    return spatial.map_dataset(_projected(t), _rates(t), "schools", settings.school_cap)


def department_planar_areas(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Projected area in km² and population density of each continental department."""
    t = _t(spark, folder, settings)
    return spatial.projected_areas(_projected(t), t.departments)


def close_boundary_gaps(spark: SparkSession, folder: str, tolerance: float = GAP_TOLERANCE_DEGREES) -> DataFrame:
    """Polygons with vertices snapped onto their neighbours', so that shared borders coincide."""
    return topology.snap_vertices(_t(spark, folder).department_outlines, tolerance)


def province_outlines(spark: SparkSession, folder: str, settings: Settings = DEFAULTS,
                      tolerance: float = GAP_TOLERANCE_DEGREES) -> DataFrame:
    """One outline per province code (first two characters), from the continental departments.

    Slivers are closed by snapping first; the outlines are returned in
    EPSG:5346 metres, like the department maps they frame.
    """
    t = _t(spark, folder, settings)
    kept = spatial.continental(t.department_outlines, settings.min_centroid_y).select("in1", "geometry")
    snapped = topology.snap_vertices(kept, tolerance)
    outlines = topology.dissolve(snapped, code_prefix("in1", 2))
    projected = spatial.reproject(outlines.withColumnRenamed("group", "in1"))
    return projected.select(F.col("in1").alias("province_code"), "geometry", "srid")


def productive_corridors(spark: SparkSession, folder: str, tolerance: float = 400.0,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """Connected groups of neighbouring departments that each employ more than the average department."""
    return corridors.productive_corridors(
        reproject_outlines(spark, folder, settings), _t(spark, folder, settings).employment, tolerance)


def employment_hot_spots(spark: SparkSession, folder: str, tolerance: float = 400.0,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """Departments amid significant clusters of high employment, and those in productive deserts."""
    return neighbourhoods.employment_hot_spots(
        reproject_outlines(spark, folder, settings), _t(spark, folder, settings).employment, tolerance)


def planning_regions(spark: SparkSession, folder: str, minimum: int = 20_000, tolerance: float = 400.0,
                     settings: Settings = DEFAULTS) -> DataFrame:
    """Neighbouring departments joined into regions with enough school-age population to plan schools for."""
    return neighbourhoods.planning_regions(
        reproject_outlines(spark, folder, settings), _t(spark, folder, settings).departments, minimum, tolerance)
