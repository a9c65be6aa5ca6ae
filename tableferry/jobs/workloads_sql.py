"""DuckDB SQL for the expected output of the workload jobs."""

from tableferry.jobs import forms_sql as form

READ_WORKLOAD = rf"""
WITH {form.csv_file_ctes("queries.csv")},
lines AS (
    SELECT folder, file_name, generate_subscripts(parts, 1) - 1 AS entry_no, {form.strip("unnest(parts)")} AS line
    FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS parts
    FROM inbox_files WHERE file_name = 'queries.sql')
)
SELECT folder, file_name, record_no - 1 AS entry_no, coalesce({form.cell_by_header("question_id")}, '') AS question_id,
       {form.cell_by_header("source_query")} AS source_query
FROM records WHERE source_query IS NOT NULL
UNION ALL
SELECT folder, file_name, entry_no, entry_no::VARCHAR, line FROM lines
WHERE line <> '' AND NOT starts_with(line, '--') AND NOT starts_with(line, '#')
"""

_QUESTIONS = f"""
    questions AS (
        SELECT * FROM (
            SELECT folder, if({form.is_json("file_text")}, {form.strip("file_text")}, '[]') AS document,
                   unnest(json_extract(document, '$[*]')) AS entry
            FROM inbox_files WHERE file_name = 'questions.json'
        )
        WHERE json_type(entry) = 'OBJECT'
    )"""

EXTRACT_WORKLOAD = f"""
WITH {_QUESTIONS}
SELECT folder, TRY_CAST(entry ->> 'question_id' AS BIGINT) AS question_id, entry ->> 'question' AS question,
       coalesce(entry ->> 'evidence', '') AS evidence, entry ->> 'SQL' AS source_query,
       coalesce(entry ->> 'difficulty', '') AS difficulty
FROM questions WHERE (entry ->> 'db_id') = 'school_meals'
"""

WORKLOAD_STATS = f"""
WITH {_QUESTIONS}
SELECT db_id, difficulty, count(*) AS questions,
       (row_number() OVER (PARTITION BY db_id ORDER BY difficulty))::INT AS label_order
FROM (SELECT entry ->> 'db_id' AS db_id, coalesce(entry ->> 'difficulty', '') AS difficulty FROM questions)
GROUP BY db_id, difficulty
"""

CHAIN_MATCHED = f"""
WITH {form.csv_file_ctes("report.csv")}
SELECT folder, coalesce({form.cell_by_header("question_id")}, '') AS question_id,
       coalesce({form.cell_by_header("converted_query")}, '') AS source_query
FROM records WHERE {form.cell_by_header("conversion_result")} = 'result_matched'
"""

WRITE_REPORT = f"""
WITH {form.csv_file_ctes("report.csv")}
SELECT folder, record_no,
       {", ".join(f"{form.cell_by_header(name)} AS {name}" for name in ("question_id", "source_query", "converted_query"))},
       {form.cell_by_header("conversion_result")} AS status,
       {", ".join(f"{form.integer(form.cell_by_header(name))} AS {name}" for name in ("attempts", "source_rows", "dest_rows"))},
       {form.cell_by_header("reason")} AS reason
FROM records
"""

SUMMARIZE_STATUS = f"""
WITH {form.csv_file_ctes("report.csv")},
counted AS (
    SELECT folder, status, len([1 FOR cells IN body IF {form.cell_by_header("conversion_result")} = status]) AS queries,
           len(body) AS total_queries
    FROM (SELECT *, unnest(['result_matched', 'unable_to_match', 'exhausted_retry']) AS status FROM files)
)
SELECT *, round_even(1000 * queries / nullif(total_queries, 0), 0) / 10 AS percentage FROM counted
"""

_RESULT_PAIRS_CTE = f"""
    runs AS (
        SELECT *, coalesce(len(column_names), 0)::INT AS width, if(error_text IS NULL, (
            SELECT count(*) FROM result_rows r WHERE r.question_id = q.question_id AND r.attempt = q.attempt
        ), 0) AS height
        FROM query_runs q
    ),
    pairs AS (
        SELECT c.question_id, c.attempt, c.route, s.column_types AS source_types, c.column_types AS target_types,
               s.height AS source_rows, c.height AS target_rows, s.width AS source_columns, c.width AS target_columns,
               s.attempt IS NULL OR s.error_text IS NOT NULL OR c.error_text IS NOT NULL AS failed
        FROM runs c LEFT JOIN runs s ON s.question_id = c.question_id AND s.attempt = 0 WHERE c.attempt > 0
    ),
    source_side AS (
        SELECT p.question_id, p.attempt, row_no, cells FROM pairs p JOIN result_rows r USING (question_id)
        WHERE r.attempt = 0 AND NOT failed
    ),
    target_side AS (
        SELECT question_id, attempt, row_no, cells
        FROM pairs JOIN result_rows USING (question_id, attempt) WHERE NOT failed
    ),
    aligned AS (
        SELECT question_id, attempt, row_no, s.cells AS source_cells, t.cells AS target_cells
        FROM source_side s FULL JOIN target_side t USING (question_id, attempt, row_no)
    ),
    paired_cells AS (
        SELECT question_id, attempt, route, row_no, column_no::INT AS column_no,
               source_cells[column_no] AS source_value, target_cells[column_no] AS target_value,
               source_types[column_no] AS a_type, target_types[column_no] AS b_type,
               {form.strip("source_value")} AS a, {form.strip("target_value")} AS b,
               {form.number("source_value")} AS x, {form.number("target_value")} AS y,
               CASE a WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS a_bit,
               CASE b WHEN 'True' THEN 1 WHEN 'False' THEN 0 END AS b_bit
        FROM (SELECT *, unnest(generate_series(1, greatest(len(source_cells), len(target_cells)))) AS column_no
        FROM aligned)
        JOIN pairs USING (question_id, attempt)
    )"""

_ABS_1E9 = "lower(a) = lower(b) OR abs(x - y) < 1e-9"
_ABS_1E9_BOOL = f"{_ABS_1E9} OR a_bit::VARCHAR = b OR a = b_bit::VARCHAR"
_ABS_1E6 = "abs(coalesce(x, if(a_type = 'bool', a_bit, NULL)) - coalesce(y, if(b_type = 'bool', b_bit, NULL))) < 1e-6"
_REL_1E4 = "coalesce(abs(x - y) <= abs(x) * 1e-4 + 1e-10, lower(a) = lower(b))"
_TYPED_1E6 = (
    "a_type IN ('int', 'float', 'bool') AND b_type IN ('int', 'float', 'bool') "
    "AND abs(coalesce(x, a_bit) - coalesce(y, b_bit)) < 1e-6"
)
_IS_WAREHOUSE_ROUTE = "route IN ('pg_to_bigquery', 'bigquery_to_pg')"
_TOLERANCE_BY_ROUTE = f"""
    CASE WHEN route IN ('sqlite_to_pg', 'pg_to_spanner') THEN {_ABS_1E9}
         WHEN route = 'sqlite_to_spanner' THEN {_ABS_1E9_BOOL}
         WHEN route = 'sqlite_to_mysql' THEN {_ABS_1E6} WHEN route = 'pg_to_mysql' THEN {_REL_1E4}
         WHEN {_IS_WAREHOUSE_ROUTE} THEN {_TYPED_1E6} END"""


def _build_mismatch_predicate(tolerance_predicate: str) -> str:
    return f"a IS DISTINCT FROM b AND NOT coalesce({tolerance_predicate}, false)"


def _verdicts(tolerance_predicate: str, empty_results_match: str = "false") -> str:
    return f"""{_RESULT_PAIRS_CTE},
    differences AS (
        SELECT question_id, attempt, row_no, column_no FROM paired_cells WHERE {_build_mismatch_predicate(tolerance_predicate)}
        QUALIFY row_number() OVER (PARTITION BY question_id, attempt ORDER BY row_no, column_no) = 1
    ),
    verdicts AS (
        SELECT question_id, attempt,
               CASE WHEN failed THEN 'error' WHEN source_rows <> target_rows THEN 'row_count'
                    WHEN source_columns <> target_columns AND NOT (source_rows = 0 AND {empty_results_match})
                        THEN 'column_count'
                    WHEN row_no IS NOT NULL THEN 'cell' ELSE 'match' END AS verdict,
               if(verdict = 'cell', row_no, NULL) AS diff_row, if(verdict = 'cell', column_no, NULL) AS diff_column
        FROM pairs LEFT JOIN differences USING (question_id, attempt)
    )"""


COMPARE_SHAPE = f"""
WITH {_RESULT_PAIRS_CTE}
SELECT question_id, attempt, source_rows, target_rows, source_columns, target_columns,
       CASE WHEN failed THEN 'error' WHEN source_rows <> target_rows THEN 'row_count'
            WHEN source_columns <> target_columns THEN 'column_count' ELSE 'match' END AS verdict
FROM pairs
"""

COMPARE_RESULTS_ABS_1E9 = f"WITH {_verdicts(_ABS_1E9)} SELECT * FROM verdicts"

COMPARE_RESULTS_ABS_1E9_BOOL = f"WITH {_verdicts(_ABS_1E9_BOOL)} SELECT * FROM verdicts"

COMPARE_RESULTS_ABS_1E6 = f"WITH {_verdicts(_ABS_1E6)} SELECT * FROM verdicts"

COMPARE_RESULTS_REL_1E4 = f"WITH {_verdicts(_REL_1E4)} SELECT * FROM verdicts"

COMPARE_RESULTS_TYPED_1E6 = (
    f"WITH {_verdicts(_TYPED_1E6, 'true')} SELECT * FROM verdicts"
)

DIFF_CELLS_BY_POSITION = f"""
WITH {_RESULT_PAIRS_CTE}
SELECT question_id, attempt, row_no, column_no, source_value, target_value FROM paired_cells WHERE {_build_mismatch_predicate(_ABS_1E9)}
"""


def _build_unmatched_count_sql(side: str, other: str) -> str:
    return f"""(
        SELECT question_id, attempt, count(*) AS n
        FROM (SELECT * EXCLUDE row_no FROM {side} EXCEPT ALL SELECT * EXCLUDE row_no FROM {other}) GROUP BY ALL
    )"""


COMPARE_UNORDERED = f"""
WITH {_RESULT_PAIRS_CTE},
moved AS (SELECT DISTINCT question_id, attempt, true AS moved FROM aligned WHERE source_cells IS DISTINCT
FROM target_cells)
SELECT question_id, attempt, coalesce(s.n, 0) AS only_in_source, coalesce(t.n, 0) AS only_in_target,
       CASE WHEN s.n > 0 OR t.n > 0 THEN 'different' WHEN m.moved THEN 'reordered' ELSE 'identical' END AS verdict
FROM pairs LEFT JOIN {_build_unmatched_count_sql("source_side", "target_side")} s USING (question_id, attempt)
LEFT JOIN {_build_unmatched_count_sql("target_side", "source_side")} t USING (question_id, attempt)
LEFT JOIN moved m USING (question_id, attempt)
WHERE NOT failed
"""

VERDICT_PER_QUESTION = f"""
WITH {_verdicts(_TOLERANCE_BY_ROUTE, _IS_WAREHOUSE_ROUTE)},
candidates AS (
    SELECT c.*, verdict = 'match' AND regexp_full_match(
        c.route, 'sqlite_to_(pg|mysql|spanner)|pg_to_(mysql|spanner|bigquery)|bigquery_to_pg'
    ) AS matched
    FROM runs c JOIN verdicts USING (question_id, attempt)
    SEMI JOIN runs s ON s.question_id = c.question_id AND s.attempt = 0 AND s.error_text IS NULL
    WHERE c.attempt <= 5
),
last_tried AS (
    SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY attempt) AS tried FROM candidates
    QUALIFY attempt = coalesce(min(attempt) FILTER (matched) OVER (PARTITION BY question_id),
                               max(attempt) OVER (PARTITION BY question_id))
)
SELECT question_id, coalesce(s.query_text, '') AS source_query, coalesce(c.query_text, '') AS converted_query,
       CASE WHEN s.attempt IS NULL OR s.error_text IS NOT NULL THEN 'unable_to_match'
            WHEN c.matched THEN 'result_matched' ELSE 'exhausted_retry' END AS status,
       coalesce(c.tried, 0)::INT AS attempts, coalesce(s.height, 0) AS source_rows, coalesce(c.height, 0) AS dest_rows
FROM (SELECT DISTINCT question_id FROM runs) LEFT JOIN (FROM runs WHERE attempt = 0) s USING (question_id)
LEFT JOIN last_tried c USING (question_id)
"""
