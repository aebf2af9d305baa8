"""Declared schemas of the raw inputs and the normalised tables.

Codes are text with significant leading zeros, so no reader infers types:
inference would turn ``02007`` into ``2007``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from .config import OFFER_FLAGS

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = T.StructType([T.StructField("x", D, True), T.StructField("y", D, True)])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
GEOMETRY = T.ArrayType(POLYGON)

SCHOOL_REGISTER = _struct(
    ("jurisdiccion", S), ("cueanexo", L), ("nombre", S), ("sector", S), ("ambito", S),
    ("domicilio", S), ("cp", S), ("telefono", S), ("localidad", S), ("codigo_localidad", S),
    ("departamento", S), ("mail", S),
    *[(flag, S) for flag in OFFER_FLAGS],
    ("fecha_actualizacion", TS),
)

EMPLOYMENT_RECORDS = _struct(
    ("anio", I), ("in_departamentos", S), ("departamento", S), ("provincia_id", I),
    ("provincia", S), ("clae6", L), ("clae2", I), ("letra", S), ("genero", S),
    ("empleo", L), ("establecimientos", L), ("empresas_exportadoras", L),
    ("fecha_publicacion", TS),
)

ACTIVITY_CATALOGUE = _struct(
    ("clae6", L), ("clae6_desc", S), ("clae3", L), ("clae2", L), ("letra", S), ("letra_desc", S),
)

CENSUS_SHEET = _struct(
    ("source_file", S), ("row_index", L), ("c0", S), ("c1", S), ("c2", S), ("c3", S), ("c4", S),
)

DEPARTMENT_OUTLINES = _struct(
    ("in1", S), ("nam", S), ("gna", S), ("fna", S), ("geometry", GEOMETRY),
)

RAW = {
    "school_register": SCHOOL_REGISTER,
    "employment_records": EMPLOYMENT_RECORDS,
    "activity_catalogue": ACTIVITY_CATALOGUE,
    "census_sheet": CENSUS_SHEET,
    "department_outlines": DEPARTMENT_OUTLINES,
}

# Census sheets that broke the layout, with a fingerprint of the cells they had then.
QUARANTINE = _struct(("source_file", S), ("fingerprint", S))

# Normalised tables.
DEPARTMENTS = _struct(
    ("department_id", S), ("department", S), ("province", S), ("pop_kindergarten", L),
    ("pop_primary", L), ("pop_secondary", L), ("pop_total", L),
)
EMPLOYMENT = _struct(
    ("activity_code", L), ("department_id", S), ("gender", S), ("employees", L),
    ("establishments", L), ("exporters", L),
)
SCHOOLS = _struct(("school_id", L), ("department_id", S), ("school", S), ("school_sector", S))
SCHOOL_LEVELS = _struct(("school_id", L), ("level", S))
ACTIVITIES = _struct(
    ("activity_code", L), ("clae6_desc", S), ("clae3", L), ("clae2", L), ("letra", S), ("sector", S),
)
