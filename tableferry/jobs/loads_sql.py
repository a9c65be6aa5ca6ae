"""DuckDB reference queries for the expected output of the load and repair jobs."""

from tableferry.jobs import forms_sql as form
from tableferry.jobs.estate import CLAIM_VALUE_COLUMNS, INSPECTION_COLUMNS

READ_SNAPSHOT = f"""
WITH {form.csv_file_ctes("inspections.csv", "inspections_cleaned.csv")}
SELECT folder, record_no, file_name, {", ".join(f"{form.cell_by_header(name)} AS {name}" for name in INSPECTION_COLUMNS)}
FROM records
WHERE file_name = 'inspections.csv' OR folder NOT IN (SELECT folder FROM files WHERE file_name = 'inspections.csv')
"""

FIT_ROW_WIDTH = f"""
WITH {form.csv_file_ctes("inspections.csv")}
SELECT folder, record_no, len(header)::INT AS header_width, len(cells)::INT AS cells_found,
       list_resize(cells, len(header)) AS cells
FROM records
"""

WRITE_CSV = "SELECT row_no, enrol_id, pupil_name, score, extras, home_area, badge, remarks FROM roster_export"

LOAD_SNAPSHOT = f"WITH {form.INSPECTION_RECORDS} SELECT * EXCLUDE rejected FROM inspections WHERE NOT rejected"

LOAD_JDBC = """
SELECT cds_code, academic_year, district_code, school_name, charter_yn, low_grade,
       CASE WHEN isfinite(enrollment_k12) THEN enrollment_k12 END AS enrollment_k12,
       CASE WHEN isfinite(frpm_k12) THEN frpm_k12 END AS frpm_k12
FROM frpm
"""

LOAD_BATCHES = "SELECT * FROM satscores"

APPEND_TABLE = "SELECT * FROM frpm"

LOAD_DATABASE = """
SELECT 'schools' AS table_name, 1 AS load_order, count(*) AS row_count FROM schools
UNION ALL SELECT 'frpm', 2, count(*) FROM frpm
UNION ALL SELECT 'meal_claims', 3, count(*) FROM meal_claims
UNION ALL SELECT 'satscores', 4, count(*) FROM satscores
"""

ISOLATE_BAD_ROWS = f"""
WITH keyed AS (SELECT *, {form.integer("enrol_id")} AS id FROM roster_export),
judged AS (
    SELECT row_no, enrol_id, [
        if(coalesce(enrol_id, '') = '', 'null_id', NULL),
        if(enrol_id <> '' AND id IS NULL, 'bad_id', NULL),
        if(id IS NOT NULL AND row_number() OVER (PARTITION BY id ORDER BY row_no) > 1, 'duplicate_id', NULL),
        if(length(pupil_name) > 40, 'long_name', NULL),
        if(score <> '' AND {form.number("score")} IS NULL, 'bad_score', NULL),
        if(enrolled_on <> '' AND {form.date("enrolled_on")} IS NULL, 'bad_date', NULL)
    ] AS tests
    FROM keyed
)
SELECT row_no, enrol_id, [reason FOR reason IN tests IF reason IS NOT NULL] AS reasons,
       row_no = min(row_no) OVER () AS is_first
FROM judged WHERE list_count(tests) > 0
"""

RESUME_ROWS = f"SELECT claim_id, {', '.join(CLAIM_VALUE_COLUMNS)} FROM meal_claims ANTI JOIN claims_target USING (claim_id)"

RESUME_ROWS_KEYLESS = """
WITH wanted AS (SELECT cds_code, served_on, meal_type, count(*) AS copies FROM meal_claims GROUP BY ALL),
held AS (SELECT cds_code, served_on, meal_type, count(*) AS copies FROM claims_target GROUP BY ALL)
SELECT w.cds_code, w.served_on, w.meal_type, w.copies AS source_copies, coalesce(h.copies, 0) AS copies_before,
       w.copies - coalesce(h.copies, 0) AS appended, w.copies AS copies_after
FROM wanted w LEFT JOIN held h
  ON w.cds_code IS NOT DISTINCT FROM h.cds_code AND w.served_on IS NOT DISTINCT FROM h.served_on
 AND w.meal_type IS NOT DISTINCT FROM h.meal_type
WHERE w.copies > coalesce(h.copies, 0)
"""

SYNC_TARGET = f"""
WITH held AS (
    SELECT t.claim_id, count(*) AS copies,
           bool_and({" AND ".join(f"s.{name} IS NOT DISTINCT FROM t.{name}" for name in CLAIM_VALUE_COLUMNS)}) AS alike
    FROM claims_target t LEFT JOIN meal_claims s ON s.claim_id = t.claim_id GROUP BY t.claim_id
)
SELECT coalesce(s.claim_id, h.claim_id) AS claim_id,
       CASE WHEN copies IS NULL THEN 'insert' WHEN s.claim_id IS NULL THEN 'delete'
            WHEN copies = 1 AND alike THEN 'keep' ELSE 'replace' END AS action,
       coalesce(copies, 0) AS rows_before, (s.claim_id IS NOT NULL)::BIGINT AS rows_after, meal_type, meals, amount
FROM meal_claims s FULL JOIN held h ON s.claim_id = h.claim_id
"""

CLAIMS_AS_ACCEPTED = """
SELECT claim_id, row_number() OVER (ORDER BY claim_id) AS row_no,
    (meals > 2000 OR octet_length(signature) > 255 OR strlen(note) > 65535) IS NOT TRUE AS loaded,
    cds_code, meals, signature, note
FROM meal_claims
"""
