"""The normalised tables restated as DuckDB SQL over the raw inputs.

These common table expressions are an independent formulation used to test
the Spark jobs: census blocks are found by row numbers and range joins
instead of running window sums.  Each query's SQL starts ``WITH`` one of
the bases below and names the raw tables as views.  Census sheets with a
layout error are left out, as the quarantine step does.
"""

from __future__ import annotations

from ..config import AGE_BANDS, CENSUS_RECODE, EMPLOYMENT_RECODE, SCHOOL_RECODE

# Leading or trailing white space, Unicode included (RE2's \s is ASCII only).
_SPACE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _pad(c: str, width: int) -> str:
    return f"(CASE WHEN length({c}) >= {width} THEN {c} ELSE lpad({c}, {width}, '0') END)"


def _recode(c: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {c} {whens} ELSE {c} END)"


EMPLOYMENT_CODE_SQL = _recode(_pad("in_departamentos", 5), EMPLOYMENT_RECODE)
SCHOOL_CODE_SQL = _recode(f"substr({_pad('codigo_localidad', 8)}, 1, 5)", SCHOOL_RECODE)
SCHOOL_CODE_UNREPAIRED_SQL = f"substr({_pad('codigo_localidad', 8)}, 1, 5)"


def flag_sql(c: str) -> str:
    return f"coalesce({_strip(c)} = '1', false)"


_BANDS = ",\n".join(
    f"    coalesce(sum(CASE WHEN d.age BETWEEN {lo} AND {hi} THEN d.people END), 0)::BIGINT AS {name}"
    for name, lo, hi in AGE_BANDS
)

# Census blocks: numbered non-blank rows, markers, the first Total before the next marker.
CENSUS_BLOCKS_SQL = f"""
census_nb AS (
  SELECT source_file, row_index, {_strip('c1')} AS c1, {_strip('c2')} AS c2,
         row_number() OVER (PARTITION BY source_file ORDER BY row_index) AS rn
  FROM census_sheet
  WHERE row_index >= 13 AND NOT (c1 IS NULL AND c2 IS NULL AND c3 IS NULL AND c4 IS NULL)
),
census_mk AS (
  SELECT source_file, rn, row_index, c1, c2,
         lead(rn) OVER (PARTITION BY source_file ORDER BY rn) AS next_rn
  FROM census_nb WHERE c1 LIKE 'AREA%'
),
census_blk AS (
  SELECT m.source_file, m.rn, m.next_rn, m.row_index AS marker_row, right(m.c1, 5) AS code, m.c2 AS name,
         (SELECT min(n.rn) FROM census_nb n
           WHERE n.source_file = m.source_file AND n.rn > m.rn + 1
             AND (m.next_rn IS NULL OR n.rn < m.next_rn) AND n.c1 LIKE 'Total%') AS total_rn
  FROM census_mk m
),
census_det AS (
  SELECT b.source_file, b.marker_row, b.code, b.name, n.row_index,
         CASE WHEN regexp_full_match(n.c1, '[+-]?[0-9]+') THEN TRY_CAST(n.c1 AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(n.c2, '[+-]?[0-9]+') THEN TRY_CAST(n.c2 AS BIGINT) END AS people,
         coalesce(regexp_full_match(n.c1, '[+-]?[0-9]+') AND regexp_full_match(n.c2, '[+-]?[0-9]+'), false) AS whole
  FROM census_blk b JOIN census_nb n
    ON n.source_file = b.source_file AND n.rn > b.rn + 1
   AND n.rn < coalesce(b.total_rn, b.next_rn, 9223372036854775807)
),
census_tot AS (
  SELECT b.source_file, b.marker_row, b.code, b.name,
         CASE WHEN regexp_full_match(n.c2, '[+-]?[0-9]+') THEN TRY_CAST(n.c2 AS BIGINT) END AS printed
  FROM census_blk b LEFT JOIN census_nb n ON n.source_file = b.source_file AND n.rn = b.total_rn
),
census_bad AS (
  SELECT source_file, row_index, 'bad_number' AS problem FROM census_det WHERE NOT whole
  UNION ALL
  SELECT b.source_file, n.row_index, 'bad_number'
  FROM census_blk b JOIN census_nb n ON n.source_file = b.source_file AND n.rn = b.total_rn
  WHERE NOT coalesce(regexp_full_match(n.c2, '[+-]?[0-9]+') AND TRY_CAST(n.c2 AS BIGINT) IS NOT NULL, false)
  UNION ALL
  SELECT source_file, marker_row, 'no_total' FROM census_blk WHERE total_rn IS NULL
)"""

DEPARTMENTS_SQL = f"""{CENSUS_BLOCKS_SQL},
census_pops AS (
  SELECT t.source_file, t.marker_row, {_recode('t.code', CENSUS_RECODE)} AS department_id, t.name AS department,
{_BANDS},
    t.printed AS pop_total
  FROM census_tot t LEFT JOIN census_det d ON d.source_file = t.source_file AND d.marker_row = t.marker_row
  WHERE t.source_file NOT IN (SELECT source_file FROM census_bad)
  GROUP BY t.source_file, t.marker_row, t.code, t.name, t.printed
),
census_prov AS (
  SELECT code, arg_min(provincia, rn) AS provincia
  FROM (SELECT {EMPLOYMENT_CODE_SQL} AS code, provincia, row_number() OVER () AS rn FROM employment_records)
  GROUP BY code
),
departments AS (
  SELECT p.department_id, p.department,
         CASE WHEN v.provincia = 'CABA' THEN 'Buenos Aires' ELSE v.provincia END AS province,
         p.pop_kindergarten, p.pop_primary, p.pop_secondary, p.pop_total
  FROM census_pops p LEFT JOIN census_prov v ON v.code = p.department_id
)"""

EMPLOYMENT_SQL = f"""
employment AS (
  SELECT clae6 AS activity_code, {EMPLOYMENT_CODE_SQL} AS department_id, genero AS gender,
         empleo AS employees, establecimientos AS establishments, empresas_exportadoras AS exporters
  FROM employment_records WHERE anio = 2022
)"""

SCHOOLS_SQL = f"""
schools AS (
  SELECT cueanexo AS school_id, {SCHOOL_CODE_SQL} AS department_id, nombre AS school, sector AS school_sector
  FROM school_register
)"""

LEVELS_SQL = f"""
levels AS (
  SELECT cueanexo AS school_id, 'Jardin' AS level FROM school_register
   WHERE {flag_sql('comun')} AND {flag_sql('nivel_inicial_jardin')}
  UNION ALL
  SELECT cueanexo, 'Primaria' FROM school_register WHERE {flag_sql('comun')} AND {flag_sql('primario')}
  UNION ALL
  SELECT cueanexo, 'Secundaria' FROM school_register WHERE {flag_sql('comun')} AND {flag_sql('secundario')}
)"""

ACTIVITIES_SQL = """
activities AS (
  SELECT clae6 AS activity_code, clae6_desc, clae3, clae2, letra, letra_desc AS sector FROM activity_catalogue
)"""

# Everything: departments, employment, schools, levels and activities.
ALL_TABLES_SQL = f"{DEPARTMENTS_SQL},{EMPLOYMENT_SQL},{SCHOOLS_SQL},{LEVELS_SQL},{ACTIVITIES_SQL}"
