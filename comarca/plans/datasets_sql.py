"""DuckDB statements of the chart datasets and summaries, for testing the Spark jobs.

Statements that read ``supply`` build on the school-supply report's result.
"""

from __future__ import annotations

from .base_sql import (
    ALL_TABLES_SQL, DEPARTMENTS_SQL, EMPLOYMENT_CODE_SQL, EMPLOYMENT_SQL, SCHOOL_CODE_SQL, SCHOOLS_SQL, flag_sql,
)

_DE = f"WITH {DEPARTMENTS_SQL},{EMPLOYMENT_SQL}"
_ALL = f"WITH {ALL_TABLES_SQL}"


POPULATION_VS_SCHOOLS_SQL = """
SELECT province, department, 'Jardin' AS level, pop_kindergarten AS population, kindergartens AS schools FROM supply
UNION ALL
SELECT province, department, 'Primaria', pop_primary, primaries FROM supply
UNION ALL
SELECT province, department, 'Secundaria', pop_secondary, secondaries FROM supply"""

POPULATION_PER_SCHOOL_SQL = f"""WITH points AS ({POPULATION_VS_SCHOOLS_SQL})
SELECT *, CASE WHEN schools = 0 THEN NULL ELSE population::DOUBLE / schools END AS population_per_school
FROM points"""

SCHOOL_LEVEL_GAPS_SQL = f"""WITH per_school AS ({POPULATION_PER_SCHOOL_SQL}),
thresholds AS (
  SELECT level, quantile_cont(population_per_school, 0.9) AS threshold
  FROM per_school WHERE population_per_school IS NOT NULL GROUP BY level
),
rated AS (
  SELECT p.*, t.threshold,
         CASE WHEN p.schools = 0 AND p.population > 0 THEN 'no_school'
              WHEN p.population_per_school > t.threshold THEN 'above_percentile' END AS gap
  FROM per_school p LEFT JOIN thresholds t ON p.level = t.level
)
SELECT province, department, level, population, schools, population_per_school, threshold, gap
FROM rated WHERE gap IS NOT NULL"""

SCHOOL_MEDIANS_SQL = """
WITH m AS (
  SELECT province, median(kindergartens + primaries + secondaries)::DOUBLE AS median FROM supply GROUP BY province
)
SELECT province, median,
       row_number() OVER (ORDER BY median NULLS LAST, province NULLS LAST)::INTEGER AS position
FROM m"""

SCHOOL_BOX_SUMMARY_SQL = """
WITH c AS (SELECT province, kindergartens + primaries + secondaries AS n FROM supply),
q AS (
  SELECT province, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS q2, quantile_cont(n, 0.75) AS q3
  FROM c GROUP BY province
)
SELECT q.province, q.q1::DOUBLE AS q1, q.q2::DOUBLE AS q2, q.q3::DOUBLE AS q3,
       min(c.n) FILTER (WHERE c.n BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
         AS whisker_low,
       max(c.n) FILTER (WHERE c.n BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT
         AS whisker_high,
       coalesce(list_sort(list(c.n::BIGINT) FILTER (
         WHERE c.n NOT BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))), []) AS outliers
FROM q JOIN c ON c.province IS NOT DISTINCT FROM q.province
GROUP BY q.province, q.q1, q.q2, q.q3"""

_FIT = """
  count(*)::BIGINT AS n,
  CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
  CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE power(corr(x, y), 2) END AS r2"""

NATIONAL_FEMALE_SHARE_SQL = f"""WITH {EMPLOYMENT_SQL.strip()},
t AS (SELECT sum(CASE WHEN gender = 'Mujeres' THEN employees ELSE 0 END)::DOUBLE AS w,
             sum(employees)::DOUBLE AS total FROM employment)
SELECT w / nullif(total, 0) AS share,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE printf('%.2f%%', w / total * 100) END AS label
FROM t"""

GENDER_SHARE_BY_DEPARTMENT_SQL = f"""{_DE}
SELECT d.department_id, d.province, d.department, sum(e.employees)::BIGINT AS employees,
       coalesce(sum(CASE WHEN e.gender = 'Mujeres' THEN e.employees END), 0)::BIGINT AS women,
       coalesce(sum(CASE WHEN e.gender = 'Mujeres' THEN e.employees END), 0)::DOUBLE
         / nullif(sum(e.employees), 0) AS share
FROM employment e JOIN departments d ON e.department_id = d.department_id
GROUP BY d.department_id, d.province, d.department"""

EMPLOYMENT_BY_ACTIVITY_PREFIX_SQL = f"""{_DE}
SELECT d.province,
       substr(CASE WHEN length(CAST(e.activity_code AS VARCHAR)) >= 6 THEN CAST(e.activity_code AS VARCHAR)
                   ELSE lpad(CAST(e.activity_code AS VARCHAR), 6, '0') END, 1, 3) AS activity_prefix,
       sum(e.employees)::BIGINT AS employees, count(*)::BIGINT AS rows
FROM employment e LEFT JOIN departments d ON e.department_id = d.department_id
GROUP BY 1, 2"""

EMPLOYMENT_BY_SECTOR_GENDER_SQL = f"""{_ALL}
SELECT a.sector, e.gender, sum(e.employees)::BIGINT AS employees,
       sum(e.establishments)::BIGINT AS establishments, sum(e.exporters)::BIGINT AS exporters
FROM employment e JOIN activities a ON e.activity_code = a.activity_code
GROUP BY a.sector, e.gender"""

SCHOOLS_BY_SECTOR_SQL = f"""{_ALL}
SELECT department_id, school_sector, count(*)::BIGINT AS schools, count(DISTINCT school_id)::BIGINT AS distinct_schools
FROM schools GROUP BY department_id, school_sector"""

LEVEL_COUNTS_BY_PROVINCE_SQL = f"""{_ALL}
SELECT d.province, n.level, count(*)::BIGINT AS level_rows, count(DISTINCT n.school_id)::BIGINT AS schools
FROM levels n JOIN schools e ON n.school_id = e.school_id
LEFT JOIN departments d ON e.department_id = d.department_id
GROUP BY d.province, n.level"""

PROVINCE_DEPARTMENT_COUNTS_SQL = f"""{_DE}
SELECT province, count(DISTINCT department_id)::BIGINT AS departments, sum(pop_total)::BIGINT AS pop_total
FROM departments GROUP BY province"""

POPULATION_BANDS_BY_PROVINCE_SQL = f"""{_DE}
SELECT province, sum(pop_kindergarten)::BIGINT AS pop_kindergarten, sum(pop_primary)::BIGINT AS pop_primary,
       sum(pop_secondary)::BIGINT AS pop_secondary, sum(pop_total)::BIGINT AS pop_total,
       (sum(pop_kindergarten) + sum(pop_primary) + sum(pop_secondary))::DOUBLE / nullif(sum(pop_total), 0)
         AS school_age_share
FROM departments GROUP BY province"""

ESTABLISHMENTS_BY_DEPARTMENT_SQL = f"""WITH {EMPLOYMENT_SQL.strip()}
SELECT department_id, count(*)::BIGINT AS rows, sum(employees)::BIGINT AS employees,
       sum(establishments)::BIGINT AS establishments, sum(exporters)::BIGINT AS exporters,
       sum(CASE WHEN gender = 'Mujeres' THEN exporters END)::BIGINT AS women_exporters
FROM employment GROUP BY department_id"""

EMPLOYMENT_TREND_BY_YEAR_SQL = f"""{_DE},
all_years AS (SELECT {EMPLOYMENT_CODE_SQL} AS department_id, anio, genero, empleo FROM employment_records)
SELECT d.province, a.anio, sum(a.empleo)::BIGINT AS employees,
       sum(CASE WHEN a.genero = 'Mujeres' THEN a.empleo END)::BIGINT AS women_employees
FROM all_years a LEFT JOIN departments d ON a.department_id = d.department_id
GROUP BY d.province, a.anio"""

REGISTER_STREAM_LEVEL_COUNTS_SQL = f"""WITH {SCHOOLS_SQL.strip()},
coded AS (SELECT {SCHOOL_CODE_SQL} AS department_id, * FROM school_register),
lv AS (
  SELECT department_id, 'Jardin' AS level FROM coded WHERE {flag_sql('comun')} AND {flag_sql('nivel_inicial_jardin')}
  UNION ALL SELECT department_id, 'Primaria' FROM coded WHERE {flag_sql('comun')} AND {flag_sql('primario')}
  UNION ALL SELECT department_id, 'Secundaria' FROM coded WHERE {flag_sql('comun')} AND {flag_sql('secundario')}
)
SELECT department_id, level, count(*)::BIGINT AS level_rows FROM lv GROUP BY department_id, level"""

EMPLOYMENT_CHANGE_BY_DEPARTMENT_SQL = f"""WITH {DEPARTMENTS_SQL},
e AS (
  SELECT {EMPLOYMENT_CODE_SQL} AS department_id,
         sum(CASE WHEN anio = 2021 THEN empleo END)::BIGINT AS previous_employees,
         sum(CASE WHEN anio = 2022 THEN empleo END)::BIGINT AS employees
  FROM employment_records WHERE anio IN (2021, 2022) GROUP BY 1
)
SELECT d.department_id, d.province, d.department, e.previous_employees, e.employees,
       e.employees - e.previous_employees AS change,
       (e.employees - e.previous_employees)::DOUBLE / nullif(e.previous_employees, 0) AS relative_change
FROM departments d JOIN e ON d.department_id = e.department_id"""

SECTOR_CONCENTRATION_BY_PROVINCE_SQL = f"""{_ALL},
per_sector AS (
  SELECT d.province, a.sector, sum(e.employees) AS employees
  FROM employment e JOIN activities a ON e.activity_code = a.activity_code
  LEFT JOIN departments d ON e.department_id = d.department_id
  GROUP BY d.province, a.sector
  HAVING sum(e.employees) IS NOT NULL)
SELECT province, sum(employees)::BIGINT AS employees,
       count(*) FILTER (WHERE employees > 0)::BIGINT AS sectors,
       sum(employees::DOUBLE * employees::DOUBLE)
         / nullif(sum(employees)::DOUBLE * sum(employees)::DOUBLE, 0) AS hhi,
       first(sector ORDER BY employees DESC, sector) AS largest_sector,
       max(employees)::DOUBLE / nullif(sum(employees)::DOUBLE, 0) AS largest_share
FROM per_sector GROUP BY province"""
