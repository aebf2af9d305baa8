"""DuckDB statements of the data-quality audits, for testing the Spark jobs."""

from __future__ import annotations

from .base_sql import (
    ALL_TABLES_SQL, CENSUS_BLOCKS_SQL, DEPARTMENTS_SQL, EMPLOYMENT_CODE_SQL, SCHOOL_CODE_SQL,
    SCHOOL_CODE_UNREPAIRED_SQL, _pad, _strip,
)
from ..config import OFFER_FLAGS

_ALL = f"WITH {ALL_TABLES_SQL}"

CODE_ERROR_RATES_SQL = f"""WITH {DEPARTMENTS_SQL},
codes AS (
  SELECT 'schools' AS source, 'before' AS stage, {SCHOOL_CODE_UNREPAIRED_SQL} AS code FROM school_register
  UNION ALL SELECT 'schools', 'after', {SCHOOL_CODE_SQL} FROM school_register
  UNION ALL SELECT 'employment', 'before', {_pad('in_departamentos', 5)} FROM employment_records WHERE anio = 2022
  UNION ALL SELECT 'employment', 'after', {EMPLOYMENT_CODE_SQL} FROM employment_records WHERE anio = 2022
),
c AS (
  SELECT source, stage, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE code IS NULL)::BIGINT AS missing,
         count(*) FILTER (WHERE code IS NOT NULL AND code NOT IN (SELECT department_id FROM departments
                                                                   WHERE department_id IS NOT NULL))::BIGINT
           AS unknown
  FROM codes GROUP BY source, stage
)
SELECT *, missing::DOUBLE / nullif(rows, 0) AS missing_rate, unknown::DOUBLE / nullif(rows, 0) AS unknown_rate
FROM c"""

KEY_VIOLATIONS_SQL = f"""{_ALL}
SELECT 'departments' AS table_name, department_id AS key_value, count(*)::BIGINT AS rows,
       count(DISTINCT (department, province, pop_kindergarten, pop_primary, pop_secondary, pop_total))::BIGINT
         AS versions
FROM departments GROUP BY department_id HAVING count(*) > 1
UNION ALL
SELECT 'schools', CAST(school_id AS VARCHAR), count(*), count(DISTINCT (department_id, school, school_sector))
FROM schools GROUP BY school_id HAVING count(*) > 1
UNION ALL
SELECT 'activities', CAST(activity_code AS VARCHAR), count(*),
       count(DISTINCT (clae6_desc, clae3, clae2, letra, sector))
FROM activities GROUP BY activity_code HAVING count(*) > 1"""

UNKNOWN_SCHOOL_DEPARTMENTS_SQL = f"""WITH {DEPARTMENTS_SQL}
SELECT code AS department_id, count(*)::BIGINT AS schools, min(codigo_localidad) AS sample_locality
FROM (SELECT {SCHOOL_CODE_SQL} AS code, codigo_localidad FROM school_register)
WHERE code IS NULL OR code NOT IN (SELECT department_id FROM departments WHERE department_id IS NOT NULL)
GROUP BY code"""

UNCATALOGUED_ACTIVITIES_SQL = f"""{_ALL}
SELECT activity_code, count(*)::BIGINT AS rows, sum(employees)::BIGINT AS employees
FROM employment
WHERE activity_code IS NULL OR activity_code NOT IN (SELECT clae6 FROM activity_catalogue WHERE clae6 IS NOT NULL)
GROUP BY activity_code"""

_REGISTER_COLUMNS = (
    "jurisdiccion, nombre, sector, ambito, domicilio, cp, telefono, localidad, codigo_localidad, departamento, "
    "mail, " + ", ".join(OFFER_FLAGS) + ", fecha_actualizacion"
)

REGISTER_DUPLICATE_ROWS_SQL = f"""
SELECT cueanexo, count(*)::BIGINT AS rows, count(DISTINCT ({_REGISTER_COLUMNS}))::BIGINT AS distinct_rows,
       (count(*) - count(DISTINCT ({_REGISTER_COLUMNS})))::BIGINT AS exact_repeats,
       max(fecha_actualizacion) AS latest_update
FROM school_register GROUP BY cueanexo HAVING count(*) > 1"""

REGISTER_FLAG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{flag}' AS flag, {flag} AS raw_value, count(*)::BIGINT AS rows, "
    f"coalesce({_strip(flag)} = '1', false) AS is_set FROM school_register GROUP BY {flag}"
    for flag in OFFER_FLAGS
)

REGISTER_CODE_VALIDATION_SQL = f"""
SELECT cueanexo, codigo_localidad, 'no_id' AS problem FROM school_register WHERE cueanexo IS NULL
UNION ALL
SELECT cueanexo, codigo_localidad, 'no_locality' FROM school_register WHERE codigo_localidad IS NULL
UNION ALL
SELECT cueanexo, codigo_localidad, 'bad_locality' FROM school_register
WHERE codigo_localidad IS NOT NULL AND NOT regexp_full_match({_strip('codigo_localidad')}, '[0-9]{{7,8}}')"""

EMPLOYMENT_DUPLICATE_KEYS_SQL = f"""
SELECT anio, {EMPLOYMENT_CODE_SQL} AS department_id, clae6, genero, count(*)::BIGINT AS rows,
       count(DISTINCT (empleo, establecimientos, empresas_exportadoras, fecha_publicacion))::BIGINT AS versions,
       min(fecha_publicacion) AS first_published, max(fecha_publicacion) AS last_published
FROM employment_records GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

DEPARTMENTS_WITHOUT_FACTS_SQL = f"""{_ALL}
SELECT * FROM (
  SELECT d.department_id, d.department, d.province,
         EXISTS (SELECT 1 FROM schools s WHERE s.department_id = d.department_id) AS has_schools,
         EXISTS (SELECT 1 FROM employment e WHERE e.department_id = d.department_id) AS has_employment
  FROM departments d
) WHERE NOT (has_schools AND has_employment)"""

CENSUS_BLOCK_ROWS_SQL = f"""WITH {CENSUS_BLOCKS_SQL}
SELECT source_file, row_index, code AS department_id, name AS department, age, people, printed AS printed_total
FROM census_det JOIN (SELECT source_file AS f, marker_row AS m, printed FROM census_tot) t
  ON t.f = census_det.source_file AND t.m = census_det.marker_row"""

CENSUS_TOTAL_MISMATCH_SQL = f"""WITH {CENSUS_BLOCKS_SQL},
s AS (
  SELECT t.source_file, t.marker_row, t.code, t.printed, coalesce(sum(d.people), 0)::BIGINT AS summed
  FROM census_tot t LEFT JOIN census_det d ON d.source_file = t.source_file AND d.marker_row = t.marker_row
  GROUP BY t.source_file, t.marker_row, t.code, t.printed
)
SELECT source_file, marker_row AS row_index, code AS department_id, printed AS printed_total,
       summed AS summed_total, printed - summed AS difference
FROM s WHERE printed IS DISTINCT FROM summed"""

CENSUS_BLOCK_ERRORS_SQL = f"""WITH {CENSUS_BLOCKS_SQL}
SELECT source_file, row_index, problem FROM census_bad"""
