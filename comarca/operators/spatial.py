"""Department polygons as nested arrays: winding, areas, centroids, projection, maps.

A geometry is ``array<array<array<struct<x, y>>>>``: parts, each a list of
closed rings whose first ring is the outer ring and later rings holes.  All
per-feature geometry is computed with Spark's higher-order array functions
(``transform``, ``zip_with``, ``aggregate``), so every feature is processed
inside the JVM, in place, with no shuffle and no Python per point.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULTS


def ring_pairs(ring: Column, fn) -> Column:
    """``fn(a, b)`` over consecutive points of a closed ring."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(F.slice(ring, 1, n), F.slice(ring, 2, n), fn)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


def ring_twice_area(ring: Column) -> Column:
    """Twice the signed planar area (positive when counterclockwise), about the ring's first point."""
    x0, y0 = ring[0]["x"], ring[0]["y"]
    return _total(ring_pairs(ring, lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)))


def normalise_winding(geometry: Column) -> Column:
    """Outer rings counterclockwise, holes clockwise.

    A ring already wound that way keeps its point order; any other ring
    (including one without area) is reversed.  No point moves.
    """
    return F.transform(geometry, lambda part: F.transform(
        part, lambda ring, i: F.when(
            ((i == 0) & (ring_twice_area(ring) > 0)) | ((i > 0) & (ring_twice_area(ring) < 0)),
            ring).otherwise(F.reverse(ring))))


def area_and_centroid(geometry: Column) -> Column:
    """``struct(area, centroid_x, centroid_y)`` of a geometry in its own planar units.

    Area is outer rings minus holes, over all parts.  Each ring contributes
    its absolute area and first moments, holes with negative weight; all
    moments are taken about the feature's first point to keep precision.
    The centroid is NULL when the area is 0.
    """
    x0, y0 = geometry[0][0][0]["x"], geometry[0][0][0]["y"]

    def ring_terms(ring, i):
        weight = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        cross = ring_pairs(ring, lambda a, b: F.struct(
            ((a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0)).alias("c"),
            (a["x"] + b["x"] - 2 * x0).alias("sx"),
            (a["y"] + b["y"] - 2 * y0).alias("sy")))
        twice = _total(F.transform(cross, lambda t: t["c"]))
        mx = _total(F.transform(cross, lambda t: t["c"] * t["sx"]))
        my = _total(F.transform(cross, lambda t: t["c"] * t["sy"]))
        sign = F.signum(twice)
        return F.struct(
            (weight * F.abs(twice) / 2).alias("a"),
            (weight * sign * mx / 6).alias("mx"),
            (weight * sign * my / 6).alias("my"))

    terms = F.flatten(F.transform(geometry, lambda part: F.transform(part, ring_terms)))
    area = _total(F.transform(terms, lambda t: t["a"]))
    mx = _total(F.transform(terms, lambda t: t["mx"]))
    my = _total(F.transform(terms, lambda t: t["my"]))
    flat = area == 0
    return F.struct(
        area.alias("area"),
        F.when(flat, F.lit(None)).otherwise(x0 + mx / area).alias("centroid_x"),
        F.when(flat, F.lit(None)).otherwise(y0 + my / area).alias("centroid_y"))


def planar_area(geometry: Column) -> Column:
    """Outer rings minus holes, all parts, in the geometry's planar units."""
    return _total(F.flatten(F.transform(geometry, lambda part: F.transform(
        part, lambda ring, i: F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.abs(ring_twice_area(ring)) / 2))))


def outline_table(outlines: DataFrame, srid: int = 4326) -> DataFrame:
    """The geometry table: each feature with consistent winding and its coordinate system."""
    return outlines.select("in1", normalise_winding(F.col("geometry")).alias("geometry"),
                           F.lit(srid).alias("srid"))


def centroids(outlines: DataFrame) -> DataFrame:
    """Area and area-weighted centroid of every feature in source coordinates."""
    m = area_and_centroid(F.col("geometry"))
    return outlines.select("in1", m["area"].alias("area"), m["centroid_x"].alias("centroid_x"),
                           m["centroid_y"].alias("centroid_y"))


def continental(outlines: DataFrame, min_y: float = DEFAULTS.min_centroid_y) -> DataFrame:
    """Whole features whose centroid lies strictly north of ``min_y``; nothing is clipped."""
    return outlines.where(area_and_centroid(F.col("geometry"))["centroid_y"] > F.lit(min_y))


# Transverse Mercator on the GRS80 ellipsoid, after Karney (2011), series to sixth order in n.
GRS80_A = 6378137.0
GRS80_INVERSE_FLATTENING = 298.257222101


class TransverseMercator:
    """Forward transverse Mercator projection as Spark column expressions.

    ``latitude_origin`` of -90 (the south pole) and a false northing of 0 give
    EPSG:5346's northings, measured from the pole along the meridian.
    """

    def __init__(self, central_meridian: float, latitude_origin: float, scale: float,
                 false_easting: float, false_northing: float,
                 a: float = GRS80_A, inverse_flattening: float = GRS80_INVERSE_FLATTENING):
        f = 1.0 / inverse_flattening
        n = f / (2 - f)
        self.e = math.sqrt(f * (2 - f))
        self.lon0 = central_meridian
        self.k0 = scale
        self.fe = false_easting
        self.fn = false_northing
        self.big_a = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)
        # Coefficients alpha_1..alpha_6 of the Krüger series (Karney 2011, eq. 35).
        self.alpha = (
            n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180 - 127 * n ** 5 / 288
            + 7891 * n ** 6 / 37800,
            13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440 + 281 * n ** 5 / 630
            - 1983433 * n ** 6 / 1935360,
            61 * n ** 3 / 240 - 103 * n ** 4 / 140 + 15061 * n ** 5 / 26880 + 167603 * n ** 6 / 181440,
            49561 * n ** 4 / 161280 - 179 * n ** 5 / 168 + 6601661 * n ** 6 / 7257600,
            34729 * n ** 5 / 80640 - 3418889 * n ** 6 / 1995840,
            212378941 * n ** 6 / 319334400,
        )
        self.xi0 = self._xi_of_latitude(latitude_origin)

    def _xi_of_latitude(self, lat: float) -> float:
        """Rectifying-scaled northing of a latitude on the central meridian (plain Python)."""
        phi = math.radians(lat)
        if abs(abs(lat) - 90.0) < 1e-12:
            return math.copysign(math.pi / 2, lat)
        t = math.sinh(math.atanh(math.sin(phi)) - self.e * math.atanh(self.e * math.sin(phi)))
        xi_p = math.atan2(t, 1.0)
        return xi_p + sum(a * math.sin(2 * (j + 1) * xi_p) for j, a in enumerate(self.alpha))

    def point(self, p: Column) -> Column:
        """Project a ``struct(x=longitude, y=latitude)`` in degrees to ``struct(x, y)`` in metres."""
        e = F.lit(self.e)
        step1 = F.struct(
            F.sinh(F.atanh(F.sin(F.radians(p["y"]))) - e * F.atanh(e * F.sin(F.radians(p["y"])))).alias("t"),
            F.radians(p["x"] - F.lit(self.lon0)).alias("lam"))
        return self._finish(step1)

    def _finish(self, s: Column) -> Column:
        xi_p = F.atan2(s["t"], F.cos(s["lam"]))
        eta_p = F.atanh(F.sin(s["lam"]) / F.sqrt(1 + s["t"] * s["t"]))
        return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))

    def series(self, q: Column) -> Column:
        xi = q["xi"]
        eta = q["eta"]
        for j, a in enumerate(self.alpha, start=1):
            xi = xi + F.lit(a) * F.sin(2 * j * q["xi"]) * F.cosh(2 * j * q["eta"])
            eta = eta + F.lit(a) * F.cos(2 * j * q["xi"]) * F.sinh(2 * j * q["eta"])
        ka = self.k0 * self.big_a
        return F.struct(
            (F.lit(self.fe) + F.lit(ka) * eta).alias("x"),
            (F.lit(self.fn) + F.lit(ka) * (xi - F.lit(self.xi0))).alias("y"))

    def geometry(self, g: Column) -> Column:
        """Project every point; parts, rings and point order are kept."""
        return F.transform(g, lambda part: F.transform(part, lambda ring: F.transform(
            F.transform(ring, self.point), self.series)))


# EPSG:5346 (POSGAR 2007 / Argentina 4): central meridian -63, origin at the south pole,
# scale 1, false easting 4,500,000 m, false northing 0, on GRS80.
ARGENTINA_4 = dict(central_meridian=-63.0, latitude_origin=-90.0, scale=1.0,
                   false_easting=4_500_000.0, false_northing=0.0)
ARGENTINA_4_SRID = 5346


def reproject(outlines: DataFrame, projection: TransverseMercator | None = None,
              srid: int = ARGENTINA_4_SRID) -> DataFrame:
    """Features with their geometry projected to metres."""
    projection = projection or TransverseMercator(**ARGENTINA_4)
    others = [c for c in outlines.columns if c not in ("geometry", "srid")]
    return outlines.select(*others, projection.geometry(F.col("geometry")).alias("geometry"),
                           F.lit(srid).alias("srid"))


def attach_metrics(outlines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each feature left-joined to per-department metrics by code (text, no padding)."""
    return outlines.join(rates, outlines["in1"] == rates["department_id"], "left").drop("department_id")


def map_dataset(projected: DataFrame, rates: DataFrame, value: str, cap: int) -> DataFrame:
    """Projected features with a metric, its capped colour value and a no-data flag.

    ``colour_value`` is ``cap`` above the cap and the value otherwise; NULL
    stays NULL (``least`` would skip it) and is flagged as no data.
    """
    joined = attach_metrics(projected.select("in1", "geometry"), rates.select("department_id", value))
    v = F.col(value)
    return joined.select(
        "in1", v, F.when(v > F.lit(cap), F.lit(cap).cast("long")).otherwise(v).alias("colour_value"),
        v.isNull().alias("no_data"), "geometry")


def projected_areas(projected: DataFrame, departments: DataFrame) -> DataFrame:
    """Area in km² of each projected feature and population density where the census knows it."""
    areas = projected.select("in1", (planar_area(F.col("geometry")) / 1e6).alias("area_km2"))
    joined = areas.join(departments.select("department_id", "pop_total"),
                        areas["in1"] == departments["department_id"], "left")
    return joined.select("in1", "area_km2", F.try_divide(F.col("pop_total").cast("double"),
                                                         F.col("area_km2")).alias("density"))
