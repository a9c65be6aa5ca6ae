"""DuckDB SQL for the expected output of the profiling jobs."""

from itertools import combinations

from tableferry.jobs import forms_sql as form

_TEXT_OR_INTEGER = "type IN ('VARCHAR', 'SMALLINT', 'INTEGER', 'BIGINT')"
_MAX_LENGTH_EXPR = "coalesce(max(length(cell)), 0)::INT"

PROFILE_TABLES = f"""
WITH {form.unpivot_ctes("roster_export", "satscores", "documents")}
SELECT table_name, column_name, ordinal, count(present) AS total_rows, {_MAX_LENGTH_EXPR} AS max_length,
       count(present) - count(cell) AS null_cells, count(*) FILTER (cell = '') AS empty_cells
FROM cells GROUP BY table_name, column_name, ordinal
"""

PROFILE_SNAPSHOTS = f"""
WITH {form.csv_file_ctes("inspections.csv", "inspections_cleaned.csv")}
SELECT folder, file_name, column_name, ordinal::INT AS ordinal, len(body) AS total_rows,
       coalesce(list_max([length(cells[ordinal]) FOR cells IN body]), 0)::INT AS max_length
FROM (SELECT *, unnest(header) AS column_name, generate_subscripts(header, 1) AS ordinal FROM files)
"""

SAMPLE_ROWS = f"""
WITH {form.csv_file_ctes("inspections.csv")}
SELECT folder, section, record_no, total_rows,
       [if(length(cell) > 200, left(cell, 200) || '...', cell) FOR cell IN cells] AS cells
FROM (SELECT *, unnest(['first', 'last']) AS section FROM records)
WHERE if(section = 'first', record_no <= 5, total_rows BETWEEN 6 AND 500 AND record_no > total_rows - 5)
"""

SAMPLE_RESULTS = """
WITH placed AS (
    SELECT *, count(*) OVER result AS total_rows, row_number() OVER (result ORDER BY row_no) AS place
    FROM result_rows WINDOW result AS (PARTITION BY question_id, attempt)
)
SELECT question_id, attempt, section, row_no, total_rows, cells
FROM (SELECT *, unnest(['first', 'last']) AS section FROM placed)
WHERE if(section = 'first', place <= 5, total_rows > 5 AND place > total_rows - 5)
"""

WIDEST_COLUMNS = f"""
WITH {form.unpivot_ctes("schools", "frpm", "roster_export", "meal_claims")},
lengths AS (SELECT table_name, column_name, ordinal, {_MAX_LENGTH_EXPR} AS max_length
FROM cells WHERE type = 'VARCHAR' GROUP BY ALL)
SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY max_length DESC, ordinal))::INT AS place,
       column_name, max_length
FROM lengths WHERE max_length > 0 QUALIFY place <= 20
"""

SIZE_COLUMNS = f"""
WITH {form.unpivot_ctes("schools", "roster_export", "meal_claims")},
sizes AS (
    SELECT table_name, column_name, type = 'VARCHAR' AS is_text, {_MAX_LENGTH_EXPR} AS longest, max(strlen(cell)) AS bytes,
           if(count(TRY_CAST(cell AS INTEGER)) = count(cell), 'INT', 'BIGINT') AS integer_type
    FROM cells WHERE {_TEXT_OR_INTEGER} GROUP BY table_name, column_name, type
)
SELECT table_name, column_name, if(is_text, longest, NULL) AS max_length,
       CASE WHEN NOT is_text THEN integer_type WHEN longest = 0 THEN 'VARCHAR(255)'
            WHEN longest < 100 THEN 'VARCHAR(' || greatest(50, 2 * longest) || ')'
            WHEN longest <= 255 THEN 'VARCHAR(' || greatest(255, (3 * longest + 1) // 2) || ')'
            ELSE 'TEXT' END AS buffered_type,
       CASE WHEN NOT is_text THEN integer_type
            WHEN regexp_matches(column_name, '(id|code)$') AND longest < 100 THEN 'VARCHAR(' || (longest + 50) || ')'
            WHEN bytes > 65535 THEN 'LONGTEXT' ELSE 'TEXT' END AS text_first_type
FROM sizes
"""

DETECT_GEOMETRY = rf"""
WITH {form.unpivot_ctes("roster_export", "meal_claims")}
SELECT table_name, column_name,
       count(*) FILTER (regexp_matches(
           {form.strip("cell")},
           '(?i)^(srid=\d+;)?((multi)?(point|linestring|polygon)|geometrycollection) *(z|m|zm)? *(\(|empty)'
       )) AS geometry_cells,
       if(geometry_cells > 0, 'LONGTEXT', NULL) AS target_type
FROM cells WHERE type = 'VARCHAR' GROUP BY table_name, column_name
"""


def _candidate_key_checks_sql(table: str, *columns: str) -> str:
    queries = []
    for position, key_columns in enumerate(
        [*combinations(columns, 1), *combinations(columns, 2)]
    ):
        not_null_predicate = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
        key_suffix_count = sum(name.endswith(("id", "code")) for name in key_columns)
        queries.append(
            f"""SELECT '{table}' AS table_name, '{",".join(key_columns)}' AS candidate, count(*) AS total,
                       count(*) FILTER (NOT ({not_null_predicate})) AS null_rows,
                       count(DISTINCT ({", ".join(key_columns)})) FILTER ({not_null_predicate}) AS distinct_values,
                       [{len(key_columns)}, {-key_suffix_count}, {position}] AS preference
                FROM {table}"""
        )
    return " UNION ALL ".join(queries)


INFER_KEYS = f"""
WITH tests AS (
    {_candidate_key_checks_sql("meal_claims", "claim_id", "cds_code", "claim_uuid")}
    UNION ALL {_candidate_key_checks_sql("query_runs", "question_id", "attempt", "route")}
    UNION ALL {_candidate_key_checks_sql("conversations", "conv_id", "turn", "role")}
    UNION ALL {_candidate_key_checks_sql("lineitem", "l_orderkey", "l_partkey", "l_linenumber")}
)
SELECT table_name, candidate, null_rows, distinct_values, is_key,
       is_key AND row_number() OVER (PARTITION BY table_name, is_key ORDER BY preference) = 1 AS proposed
FROM (SELECT *, total > 0 AND null_rows = 0 AND distinct_values = total AS is_key FROM tests)
"""

EXACT_DISTINCT_VALUES = f"""
WITH {form.unpivot_ctes("meal_claims", "roster_export", "schools")}
SELECT table_name, column_name, count(present) AS total_rows, count(present) - count(cell) AS null_cells,
       count(DISTINCT cell) AS distinct_values
FROM cells WHERE {_TEXT_OR_INTEGER} GROUP BY table_name, column_name
"""

ADD_SURROGATE_KEY = """
SELECT row_number() OVER (
           ORDER BY cds_code NULLS FIRST, academic_year NULLS FIRST, enrollment_k12 NULLS FIRST, frpm_k12 NULLS FIRST
       ) AS generated_id,
       cds_code, academic_year, enrollment_k12, frpm_k12
FROM frpm
"""
