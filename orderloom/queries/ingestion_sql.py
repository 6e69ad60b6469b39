"""DuckDB SQL for the JSON hand-off checks. The CSV queries are tested against a parser."""

from orderloom.queries.common_sql import HANDOFF_LINES
from orderloom.schema import CLEAN_SCHEMA

CHECK_JSON_FOLDER_SQL = f"""
    SELECT file_name, file_name LIKE '%.json' AS is_input, count(*) AS line_count,
        count(object) AS object_lines, count(*) FILTER (is_blank) AS blank_lines,
        count(*) FILTER (object IS NULL AND NOT is_blank) AS broken_lines,
        min(line_id) FILTER (object IS NULL AND NOT is_blank) AS first_broken_line_id
    FROM (SELECT *, regexp_full_match(json_text, '[ \\t\\r\\n]*') AS is_blank FROM {HANDOFF_LINES})
    GROUP BY file_name"""

JSON_FIELD_DRIFT_SQL = f"""
    WITH inputs AS (SELECT * FROM {HANDOFF_LINES} WHERE file_name LIKE '%.json'),
    known AS (
        SELECT DISTINCT file_name, field_name,
            CASE declared WHEN 'int' THEN 'bigint' WHEN 'double' THEN 'double' ELSE 'string' END
                AS expected
        FROM (
            SELECT file_name, unnest({list(CLEAN_SCHEMA)}) AS field_name,
                unnest({list(CLEAN_SCHEMA.values())}) AS declared
            FROM inputs)),
    found AS (
        SELECT file_name, field_name, count(*) AS value_count,
            CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
                 WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                 ELSE 'string' END AS found_type
        FROM (
            SELECT *, json_type(object, '/' || field_name) AS kind
            FROM (SELECT file_name, object, unnest(json_keys(object)) AS field_name FROM inputs))
        WHERE kind <> 'NULL' GROUP BY ALL)
    SELECT file_name, field_name, coalesce(value_count, 0) AS value_count,
        coalesce(found_type, 'absent') AS inferred_type,
        found_type IS DISTINCT FROM expected AS is_drift
    FROM found FULL JOIN known USING (file_name, field_name)"""
