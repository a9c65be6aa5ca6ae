"""DuckDB reference queries for the expected output of the migration jobs."""

from tableferry.jobs import forms_sql as form

_TEXT_COLUMNS = "COLUMNS(* EXCLUDE row_no)"

EXPORT_SNAPSHOT = f"""
WITH {form.unpivot_ctes("schools", "frpm", "satscores", "meal_claims")},
tables AS (
    SELECT table_name, count(present) FILTER (ordinal = 1) AS row_count, max(ordinal) AS column_count,
           count(present) - count(cell) AS null_cells
    FROM cells GROUP BY table_name
)
SELECT *, (sum(row_count) OVER ())::BIGINT AS total_rows, (count(*) OVER ())::INT AS table_count FROM tables
"""


def _school_table_report_sql(table: str, load_order: int, true_count_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, {load_order} AS load_order, (SELECT count(*) FROM {table}) AS source_rows,
           count(*) AS loaded_rows, (SELECT count(*) FROM {table}) - count(*) AS rejected_rows,
           (SELECT count(*) FROM (SELECT COLUMNS(*)::VARCHAR FROM loaded_{table})
            UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*))) WHERE coalesce(cell, '') = '') AS null_cells,
           ({true_count_expr})::BIGINT AS true_flags
    FROM loaded_{table}"""


MIGRATE_SQLITE_TO_PG = f"""
WITH loaded_schools AS (
    SELECT * FROM schools WHERE cds_code <> '' AND coalesce(charter, 0) IN (0, 1) AND coalesce(magnet, 0) IN (0, 1)
),
loaded_frpm AS (
    SELECT * FROM frpm
    WHERE coalesce(charter_yn, 0) IN (0, 1)
      AND (coalesce(cds_code, '') = '' OR cds_code IN (SELECT cds_code FROM loaded_schools))
),
loaded_satscores AS (SELECT * FROM satscores WHERE cds IN (SELECT cds_code FROM loaded_schools))
{_school_table_report_sql("schools", 1, "count(*) FILTER (charter = 1) + count(*) FILTER (magnet = 1)")}
UNION ALL {_school_table_report_sql("frpm", 2, "count(*) FILTER (charter_yn = 1)")}
UNION ALL {_school_table_report_sql("satscores", 3, "0")}
"""


def _mysql_roster_ctes(null_normalized_expr: str) -> str:
    return f"""
    cleaned AS (
        SELECT row_no, is_boarder IS NOT NULL AS had_flag, replace({null_normalized_expr}, chr(13), '') FROM roster_export
    ),
    typed AS (
        SELECT *, {form.integer("enrol_id")} AS id, {form.number("score")} AS points,
               {form.timestamp_ntz("updated_at")} AS clock,
               CASE WHEN lower(is_boarder) IN ('t', 'true', '1', 'yes') THEN 1
                    WHEN lower(is_boarder) IN ('f', 'false', '0', 'no') OR (is_boarder IS NULL AND had_flag) THEN 0
               END::TINYINT AS flag
        FROM cleaned
    ),
    sound AS (
        SELECT * FROM typed
        WHERE NOT ({form.parse_failed("enrol_id", "id")} OR {form.parse_failed("updated_at", "clock")}
                   OR {form.parse_failed("is_boarder", "flag")}
                   OR ({form.parse_failed("score", "points")} AND score NOT IN {form.SPECIAL_FLOAT_LIST}))
    )"""


MIGRATE_SQLITE_TO_MYSQL = f"""
WITH {_mysql_roster_ctes(form.unless_broad_marker(_TEXT_COLUMNS))}
SELECT row_no, id AS enrol_id, cds_code, pupil_name, grade, days AS days_present, points AS score,
       flag AS is_boarder, day AS enrolled_on, clock AS updated_at, remarks
FROM (SELECT *, {form.integer("days_present")} AS days, {form.date("enrolled_on")} AS day FROM sound) parsed
WHERE NOT ({form.parse_failed("parsed.days_present", "days")} OR {form.parse_failed("parsed.enrolled_on", "day")})
"""

MIGRATE_PG_TO_MYSQL = f"""
WITH {_mysql_roster_ctes(form.strip(form.null_if_marker(_TEXT_COLUMNS)))}
SELECT row_no, id AS enrol_id, pupil_name, grade, points AS score, flag AS is_boarder, clock AS updated_at,
       extras, home_area, remarks
FROM sound
"""

MIGRATE_SQLITE_TO_SPANNER = f"""
WITH cleaned AS (
    SELECT row_no, CASE WHEN {_TEXT_COLUMNS} NOT IN ('', 'NULL') THEN {_TEXT_COLUMNS} END FROM roster_export
),
typed AS (
    SELECT *, {form.integer("enrol_id")} AS id, {form.integer("days_present")} AS days,
           {form.number_or_special("score")} AS points, {form.date("enrolled_on")} AS day
    FROM cleaned
)
SELECT row_no, row_no AS generated_id, id AS enrol_id, cds_code, pupil_name, days AS days_present, points AS score,
       {form.truthy("is_boarder")} AS is_boarder, day AS enrolled_on
FROM typed
WHERE NOT ({form.parse_failed("typed.enrol_id", "id")} OR {form.parse_failed("typed.days_present", "days")}
           OR {form.parse_failed("typed.score", "points")} OR {form.parse_failed("typed.enrolled_on", "day")})
"""

MIGRATE_PG_TO_SPANNER = f"""
WITH cleaned AS (SELECT row_no, {form.null_if_marker(_TEXT_COLUMNS)} FROM roster_export),
typed AS (SELECT *, {form.integer("enrol_id")} AS id, {form.utc_clock("updated_at")} AS clock FROM cleaned)
SELECT id AS enrol_id, row_no, cds_code, pupil_name, {form.truthy("is_boarder")} AS is_boarder,
       timezone('UTC', clock) AS updated_at, extras
FROM typed
WHERE id IS NOT NULL AND NOT {form.parse_failed("typed.updated_at", "clock")} AND (extras IS NULL OR {form.is_json("extras")})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
"""

MIGRATE_PG_TO_BIGQUERY = f"""
WITH cleaned AS (
    SELECT claim_id, {form.null_if_marker("cds_code")} AS cds_code, served_on, submitted_at,
           {form.null_if_marker("meal_type")} AS meal_type, meals::BIGINT AS meals, sittings::BIGINT AS sittings,
           amount, unit_rate, approved, allergens, {form.null_if_marker("details")} AS details, signature,
           {form.null_if_marker("note")} AS note
    FROM meal_claims
)
SELECT * FROM cleaned WHERE details IS NULL OR {form.is_json("details")}
"""

MIGRATE_BIGQUERY_TO_PG = f"""
WITH {form.unpivot_ctes("schools", "satscores", "frpm", "claims_target")},
counted AS (
    SELECT table_name, column_name, ordinal, type, count(present) AS total, count(nullif(cell, '')) AS filled,
           count(DISTINCT nullif(cell, '')) AS different
    FROM cells GROUP BY ALL
)
SELECT table_name,
       first(column_name ORDER BY NOT regexp_matches(column_name, '(id|code)$'), ordinal)
           FILTER (total > 0 AND different = total) AS primary_key,
       max(total) AS row_count, sum(total - filled)::BIGINT AS null_cells,
       (count(*) FILTER (type IN ('SMALLINT', 'INTEGER', 'BIGINT')))::INT AS bigint_columns
FROM counted GROUP BY table_name
"""

COPY_DATABASE = (
    f"SELECT * EXCLUDE (utc_offset_min, meal_type) FROM ({form.CONFORMED_CLAIMS})"
)

REPLAY_MIGRATION = f"""
SELECT row_no, nullif(enrol_id, '') AS enrol_id, nullif(cds_code, '') AS cds_code, nullif(pupil_name, '') AS full_name,
       {form.integer("days_present")} AS days_present, {form.number("score")} AS score,
       {form.date("enrolled_on")} AS enrolled_on, nullif(remarks, '') AS remarks
FROM roster_export
"""

MULTI_HOP_ROUND_TRIP = f"""
WITH {form.unpivot_ctes("meal_claims")},
hops AS (
    SELECT *, type = 'VARCHAR' AND if(hop = 1, cell = '', {form.strip("cell")} IN {form.NULL_MARKER_LIST}) AS nulled
    FROM (SELECT *, unnest([1, 2, 3]) AS hop FROM cells WHERE column_name <> 'claim_id')
)
SELECT hop, column_name, count(present) AS row_count, count(present) FILTER (cell IS NULL OR nulled) AS null_cells,
       count(*) FILTER (nulled) AS changed_cells
FROM hops GROUP BY hop, column_name
"""

_STAFF_LINK_CTES = """everyone (table_name, key_1, key_2) AS (
    SELECT 'staff', staff_id, 0::BIGINT FROM staff UNION ALL SELECT 'teams', district_id, team_no FROM teams
),
links (child, child_1, child_2, table_name, key_1, key_2) AS (
    SELECT 'staff', staff_id, 0::BIGINT, 'teams', district_id, team_no FROM staff
    UNION ALL SELECT 'staff', staff_id, 0, 'staff', mentor_id, 0 FROM staff
    UNION ALL SELECT 'teams', district_id, team_no, 'staff', lead_id, 0 FROM teams
)"""

MIGRATE_LINKED_TABLES = f"""
WITH RECURSIVE {_STAFF_LINK_CTES},
orphans (table_name, key_1, key_2, is_orphan) AS (
    SELECT DISTINCT child, child_1, child_2, true FROM links ANTI JOIN everyone USING (table_name, key_1, key_2)
    WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
),
lost (table_name, key_1, key_2, is_lost) AS (
    FROM orphans UNION SELECT child, child_1, child_2, true FROM links JOIN lost USING (table_name, key_1, key_2)
)
SELECT table_name, key_1, key_2,
    CASE WHEN is_orphan THEN 'orphan' WHEN is_lost THEN 'parent_rejected' ELSE 'loaded' END AS outcome
FROM everyone LEFT JOIN orphans USING (table_name, key_1, key_2) LEFT JOIN lost USING (table_name, key_1, key_2)
"""

TRACE_REJECTIONS = f"""
WITH RECURSIVE {_STAFF_LINK_CTES},
traced (table_name, key_1, key_2, root, steps) USING KEY (table_name, key_1, key_2) AS (
    SELECT child, child_1, child_2,
        min([table_name, concat_ws(',', key_1, CASE WHEN table_name = 'teams' THEN key_2 END)]), 1::BIGINT
    FROM links ANTI JOIN everyone USING (table_name, key_1, key_2)
    WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
    GROUP BY child, child_1, child_2
    UNION ALL
    SELECT child, child_1, child_2, min(root), min(steps) + 1
    FROM links JOIN traced USING (table_name, key_1, key_2)
    ANTI JOIN recurring.traced AS seen ON seen.table_name = child AND seen.key_1 = child_1 AND seen.key_2 = child_2
    GROUP BY child, child_1, child_2
)
SELECT table_name, key_1, key_2, root[1] AS root_table, root[2] AS root_key, 'absent' AS root_reason, steps FROM traced
"""
