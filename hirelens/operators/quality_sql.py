"""Expected-result SQL (DuckDB dialect) for the data-quality checks, built from the declared schemas."""

from __future__ import annotations

from hirelens import schemas


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _pk_part(name: str) -> str:
    key = schemas.PRIMARY_KEYS[name]
    return f"""
SELECT '{name}' AS table_name, CAST(k.{key} AS BIGINT) AS key_value, k.n_rows, v.versions = 1 AS identical
FROM (SELECT {key}, count(*) AS n_rows FROM {name} GROUP BY {key}) k
JOIN (SELECT {key}, count(*) AS versions FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key}) v
  ON k.{key} IS NOT DISTINCT FROM v.{key}
WHERE k.{key} IS NULL OR k.n_rows > 1"""


PRIMARY_KEY_VIOLATIONS = _union([_pk_part(n) for n in schemas.RAW_SCHEMAS])


def _fk_part(name: str) -> str:
    key = schemas.PRIMARY_KEYS[name]
    return f"""
SELECT DISTINCT '{name}' AS table_name, {key} AS row_id, candidate_id FROM {name} c
WHERE candidate_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM candidates p WHERE p.candidate_id = c.candidate_id)"""


FOREIGN_KEY_ORPHANS = _union([_fk_part(n) for n in schemas.CHILD_TABLES])


def _schema_parts() -> list[str]:
    parts = []
    lo, hi = schemas.YEAR_RANGE
    for name in schemas.RAW_SCHEMAS:
        key = schemas.PRIMARY_KEYS[name]
        for col, limit in schemas.VARCHAR_LIMITS.get(name, {}).items():
            parts.append(
                f"SELECT DISTINCT '{name}' AS table_name, {key} AS row_id, '{col}' AS column_name, "
                f"'length' AS rule FROM {name} WHERE length({col}) > {limit}"
            )
        for col, limit in schemas.TEXT_BYTE_LIMITS.get(name, {}).items():
            parts.append(
                f"SELECT DISTINCT '{name}', {key}, '{col}', 'length' FROM {name} "
                f"WHERE strlen({col}) > {limit}"
            )
        for col in schemas.YEAR_COLUMNS.get(name, ()):
            parts.append(
                f"SELECT DISTINCT '{name}', {key}, '{col}', 'range' FROM {name} "
                f"WHERE year({col}) < {lo} OR year({col}) > {hi}"
            )
    return parts


SCHEMA_VIOLATIONS = _union(_schema_parts())

DATE_ORDER_VIOLATIONS = """
SELECT DISTINCT 'work_experience' AS table_name, experience_id AS row_id, 'end_before_start' AS rule
FROM work_experience WHERE end_date < start_date
UNION ALL
SELECT DISTINCT 'work_experience', experience_id, 'start_after_as_of' FROM work_experience WHERE start_date > :as_of
UNION ALL
SELECT DISTINCT 'education', education_id, 'completion_before_start' FROM education
WHERE year(completion_year) < year(start_year)
UNION ALL
SELECT DISTINCT 'applications', application_id, 'dated_after_as_of' FROM applications WHERE application_date > :as_of
"""

RAW_QUALITY_GATE = f"""
WITH pk AS (SELECT table_name, sum(n_rows) AS v FROM ({PRIMARY_KEY_VIOLATIONS}) GROUP BY 1),
fk AS (SELECT table_name, count(*) AS v FROM ({FOREIGN_KEY_ORPHANS}) GROUP BY 1),
sv AS (SELECT table_name, count(DISTINCT row_id) AS v FROM ({SCHEMA_VIOLATIONS}) GROUP BY 1),
grid AS (
  SELECT t.table_name, c.check_name
  FROM (VALUES ('candidates'), ('work_experience'), ('education'), ('applications')) t(table_name),
       (VALUES ('primary_key'), ('foreign_key'), ('schema')) c(check_name)
),
found AS (
  SELECT table_name, 'primary_key' AS check_name, v FROM pk
  UNION ALL SELECT table_name, 'foreign_key', v FROM fk
  UNION ALL SELECT table_name, 'schema', v FROM sv
)
SELECT grid.table_name, grid.check_name, CAST(COALESCE(found.v, 0) AS BIGINT) AS violations,
       COALESCE(found.v, 0) = 0 AS passed
FROM grid LEFT JOIN found ON grid.table_name = found.table_name AND grid.check_name = found.check_name
"""


def _profile_parts() -> list[str]:
    parts = []
    for name, schema in schemas.RAW_SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            if f.dataType.typeName() == "string":
                parts.append(
                    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                    f"count(*) - count({c}) AS nulls, count(*) FILTER (WHERE {c} = '') AS empties, "
                    f"count(DISTINCT {c}) AS distinct_values, CAST(min(length({c})) AS INTEGER) AS min_length, "
                    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {name}"
                )
            else:
                parts.append(
                    f"SELECT '{name}', '{c}', count(*), count(*) - count({c}), 0, count(DISTINCT {c}), "
                    f"CAST(NULL AS INTEGER), CAST(NULL AS INTEGER) FROM {name}"
                )
    return parts


RAW_COLUMN_PROFILE = _union(_profile_parts())

DEDUPE_RAW_ROWS = _union(
    [
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows_in, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS rows_out, "
        f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS removed"
        for n in schemas.RAW_SCHEMAS
    ]
)

MULTI_TABLE_EXTRACT = _union(
    [
        f"SELECT '{n}' AS table_name, count(*) AS row_count, "
        f"count(DISTINCT {schemas.PRIMARY_KEYS[n]}) AS distinct_ids, "
        f"{len(s.fields)} AS column_count FROM {n}"
        for n, s in schemas.RAW_SCHEMAS.items()
    ]
)

QUARANTINE_INVALID_ROWS = f"""
SELECT DISTINCT table_name, key_value AS row_id, 'duplicate_id' AS reason
FROM ({PRIMARY_KEY_VIOLATIONS}) WHERE NOT identical AND key_value IS NOT NULL
UNION
SELECT DISTINCT table_name, row_id, 'orphan' FROM ({FOREIGN_KEY_ORPHANS})
UNION
SELECT DISTINCT table_name, row_id, 'schema' FROM ({SCHEMA_VIOLATIONS})
"""
