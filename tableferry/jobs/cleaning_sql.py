"""DuckDB SQL for the expected results of the cleaning jobs."""

from tableferry.jobs import forms_sql as form

NORMALIZE_NULLS = f"""
SELECT row_no, column_name, nullif(cell, '') AS as_empty, nullif(nullif(cell, ''), 'NULL') AS as_empty_or_word,
       {form.strip(form.null_if_marker("cell"))} AS as_marker, {form.unless_broad_marker("cell")} AS as_broad
FROM roster_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (grade, pupil_name, remarks))
"""

NORMALIZE_BOOLEANS = f"""
SELECT row_no, CASE WHEN is_boarder NOT IN ('', 'NULL') THEN {form.truthy("is_boarder")} END AS truthy,
       CASE WHEN lower(is_boarder) IN ('t', 'true', '1', 'yes') THEN '1'
            WHEN lower(is_boarder) IN ('f', 'false', '0', 'no', '') THEN '0' ELSE is_boarder END AS text_to_bit,
       truthy::TINYINT AS bool_to_bit,
       CASE is_boarder WHEN '0' THEN 'f' WHEN '1' THEN 't' ELSE is_boarder END AS bit_to_letter
FROM roster_export
"""

NULL_SPECIAL_FLOATS = "SELECT claim_id, if(isfinite(unit_rate), unit_rate, NULL) AS unit_rate, note FROM meal_claims"

CLEAN_TEXT = f"SELECT row_no, replace({form.strip('COLUMNS(* EXCLUDE row_no)')}, chr(13), '') FROM roster_export"

CAST_COLUMNS = f"""
WITH cleaned AS (
    SELECT row_no, CASE WHEN COLUMNS(* EXCLUDE row_no) NOT IN ('', 'NULL') THEN COLUMNS(* EXCLUDE row_no) END
    FROM roster_export
),
typed AS (
    SELECT row_no, {form.integer("enrol_id")} AS id, {form.integer("days_present")} AS days,
           {form.number_or_special("score")} AS points, {form.truthy("is_boarder")} AS flag,
           [if({form.parse_failed("enrol_id", "id")}, 'enrol_id', NULL),
            if({form.parse_failed("days_present", "days")}, 'days_present', NULL),
            if({form.parse_failed("score", "points")}, 'score', NULL)] AS tests
    FROM cleaned
)
SELECT row_no, id AS enrol_id, days AS days_present, points AS score, flag AS is_boarder,
       [name FOR name IN tests IF name IS NOT NULL] AS failed_columns
FROM typed
"""

FORMAT_TEMPORAL = f"""
SELECT row_no, ({form.date("enrolled_on")})::VARCHAR AS date_text,
       ({form.timestamp_ntz("updated_at")})::VARCHAR AS datetime_text,
       strftime({form.utc_clock("updated_at")}, '%Y-%m-%dT%H:%M:%S.%fZ') AS iso_text
FROM roster_export
"""

STRIP_TIMEZONE = f"SELECT claim_id, submitted_at FROM ({form.CONFORMED_CLAIMS})"

DECIMALS_TO_TEXT = f"SELECT claim_id, amount FROM ({form.CONFORMED_CLAIMS})"

NESTED_TO_JSON = (
    f"SELECT claim_id, allergens, daily_counts, kitchen FROM ({form.CONFORMED_CLAIMS})"
)

VALIDATE_JSON = f"""
WITH cells AS (
    SELECT 'meal_claims' AS table_name, claim_id AS row_id, details AS cell_text FROM meal_claims
    UNION ALL SELECT 'roster_export', row_no, extras FROM roster_export
)
SELECT * FROM cells WHERE {form.strip("cell_text")} NOT IN {form.NULL_MARKER_LIST} AND NOT {form.is_json("cell_text")}
"""

CONVERT_BINARY = rf"""
WITH badges AS (SELECT row_no, {form.strip(form.null_if_marker("badge"))} AS digits FROM roster_export),
staged AS (
    SELECT 'meal_claims' AS table_name, claim_id AS row_id, lower(hex(signature)) AS hex_text, false AS malformed
    FROM meal_claims
    UNION ALL
    SELECT 'roster_export', row_no,
           if(regexp_full_match(digits, '(\\x)?([0-9a-fA-F][0-9a-fA-F])*'),
              lower(replace(digits, '\x', '')), NULL) AS sound,
           {form.parse_failed("digits", "sound")}
    FROM badges
)
SELECT table_name, row_id, hex_text, unhex(hex_text) AS payload, (length(hex_text) // 2)::INT AS byte_count, malformed
FROM staged
"""

CONFORM_DIRECT = form.CONFORMED_CLAIMS

_CLEANED_CLAIM_TEXT = ", ".join(
    f"replace({form.strip(form.null_if_marker(f'c.{name}'))}, chr(13), '') AS {name}"
    for name in ("cds_code", "claim_uuid", "meal_type", "details", "note")
)

CONFORM_ROUTE = f"""
SELECT c.* REPLACE (
    {_CLEANED_CLAIM_TEXT}, make_timestamp(epoch_us(m.submitted_at)) AS submitted_at, m.amount AS amount,
    if(isfinite(m.unit_rate), m.unit_rate, NULL) AS unit_rate
)
FROM ({form.CONFORMED_CLAIMS}) c JOIN meal_claims m ON m.claim_id = c.claim_id
"""

TRANSFORM_COUNTS = f"""
WITH tried AS (
    SELECT 'schools' AS table_name, true AS succeeded, count(*) AS total,
           count(*) FILTER (regexp_matches(phone, '[^0-9]')) AS changed
    FROM schools
    UNION ALL SELECT 'satscores', true, count(*), count(*) FILTER (nfc_normalize(sname) <> sname) FROM satscores
    UNION ALL
    SELECT 'roster_export', count(days) = count(days_present), count(*), count(*) FILTER (days::VARCHAR <> days_present)
    FROM (SELECT days_present, {form.integer("days_present")} AS days FROM roster_export)
)
SELECT table_name, succeeded, total AS rows_in, if(succeeded, total, 0) AS rows_out,
       if(succeeded, changed, 0) AS changed_rows
FROM tried
"""
