"""DuckDB statements of the normalised tables and census audits, for testing the Spark jobs."""

from __future__ import annotations

from .base_sql import ACTIVITIES_SQL, DEPARTMENTS_SQL, EMPLOYMENT_SQL, LEVELS_SQL, SCHOOLS_SQL

DEPARTMENTS_TABLE_SQL = f"WITH {DEPARTMENTS_SQL}\nSELECT * FROM departments"
EMPLOYMENT_TABLE_SQL = f"WITH {EMPLOYMENT_SQL.strip()}\nSELECT * FROM employment"
SCHOOLS_TABLE_SQL = f"WITH {SCHOOLS_SQL.strip()}\nSELECT * FROM schools"
SCHOOL_LEVELS_TABLE_SQL = f"WITH {LEVELS_SQL.strip()}\nSELECT * FROM levels"
ACTIVITIES_TABLE_SQL = f"WITH {ACTIVITIES_SQL.strip()}\nSELECT * FROM activities"
