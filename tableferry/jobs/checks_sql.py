"""DuckDB SQL for the expected results of the constraint check and reconciliation jobs."""

from tableferry.jobs import forms_sql as form

CHECK_LENGTHS = """
WITH limits(column_name, declared_length) AS (
    VALUES ('cds_code', 16), ('pupil_name', 40), ('grade', 10), ('extras', 100), ('home_area', 255), ('remarks', 255)
),
cells AS (FROM roster_export UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no))))
SELECT column_name, declared_length, coalesce(max(length(cell)), 0)::INT AS max_length,
       count(*) FILTER (length(cell) > declared_length) AS too_long,
       min(row_no) FILTER (length(cell) > declared_length) AS first_row_no
FROM limits LEFT JOIN cells USING (column_name) GROUP BY column_name, declared_length
"""

CHECK_PRIMARY_KEY = """
WITH keys AS (
    SELECT 'claims_target' AS table_name, claim_id::VARCHAR AS key_1, NULL::VARCHAR AS key_2,
           claim_id IS NULL AS has_null
    FROM claims_target
    UNION ALL SELECT 'frpm', cds_code, academic_year, cds_code IS NULL OR academic_year IS NULL FROM frpm
    UNION ALL
    SELECT 'lineitem', l_orderkey::VARCHAR, l_linenumber::VARCHAR, l_orderkey IS NULL OR l_linenumber IS NULL
    FROM lineitem
)
SELECT table_name, key_1, key_2, if(has_null, 'null_key', 'duplicate') AS problem, count(*) AS row_count
FROM keys GROUP BY table_name, key_1, key_2, has_null HAVING has_null OR count(*) > 1
"""

CHECK_FOREIGN_KEYS = """
WITH used AS (
    SELECT 'frpm' AS table_name, cds_code FROM frpm UNION ALL SELECT 'satscores', cds FROM satscores
    UNION ALL SELECT 'meal_claims', cds_code FROM meal_claims
    UNION ALL SELECT 'roster_export', cds_code FROM roster_export
)
SELECT table_name, cds_code AS orphan_value, count(*) AS orphan_rows
FROM used ANTI JOIN schools USING (cds_code) WHERE cds_code IS NOT NULL GROUP BY table_name, cds_code
"""

CHECK_PRESERVED = f"""
WITH {form.csv_file_ctes("inspections.csv", "inspections_cleaned.csv")},
changed AS (
    SELECT folder FROM records GROUP BY folder, {form.cell_by_header("inspection_id")}
    HAVING sum(if(file_name = 'inspections.csv', 1, -1)) <> 0
),
compared AS (
    SELECT b.folder, b.header = a.header AS same_columns, len(b.body) AS rows_before, len(a.body) AS rows_after,
           (SELECT count(*) FROM changed WHERE changed.folder = b.folder) AS ids_changed
    FROM files b JOIN files a ON a.folder = b.folder
    WHERE b.file_name = 'inspections.csv' AND a.file_name = 'inspections_cleaned.csv'
)
SELECT *, same_columns AND ids_changed = 0 AS preserved FROM compared
"""


def _text_matches_sql(name: str) -> str:
    source, target = f"s.{name}", f"t.{name}"
    within_tolerance = f"abs({form.number(source)} - {form.number(target)}) < 1e-9"
    return f"lower({form.strip(source)}) = lower({form.strip(target)}) OR {within_tolerance}"


def _mismatch_label_sql(name: str, tolerance_condition: str = "false") -> str:
    return f"if(s.{name} IS NOT DISTINCT FROM t.{name} OR {tolerance_condition}, NULL, '{name}')"


DIFFERENCES_BY_KEY = f"""
WITH cells AS (
    SELECT claim_id, unnest([
        {", ".join(_mismatch_label_sql(name, _text_matches_sql(name)) for name in ("cds_code", "meal_type", "note"))},
        {", ".join(_mismatch_label_sql(name) for name in ("served_on", "meals", "amount", "approved"))},
        {_mismatch_label_sql("unit_rate", "abs(s.unit_rate - t.unit_rate) < 1e-9")}
    ]) AS column_name
    FROM meal_claims s JOIN claims_target t USING (claim_id)
)
SELECT claim_id, column_name, 'changed' AS problem, count(*) AS target_rows
FROM cells WHERE column_name IS NOT NULL GROUP BY claim_id, column_name
UNION ALL SELECT claim_id, NULL, 'missing', 0 FROM meal_claims ANTI JOIN claims_target USING (claim_id)
UNION ALL SELECT claim_id, NULL, 'extra', count(*)
FROM claims_target ANTI JOIN meal_claims USING (claim_id) GROUP BY claim_id
"""


def _daily_meals_sql(table: str) -> str:
    return f"""
    SELECT row_no, unnest([1, 2, 3]) AS column_no, unnest(cells) AS cell
    FROM (
        SELECT row_number() OVER (ORDER BY served_on NULLS FIRST) AS row_no,
               [served_on::VARCHAR, count(*)::VARCHAR, sum(meals)::VARCHAR] AS cells
        FROM {table} GROUP BY served_on
    )"""


_DAILY_DIFFERENCES = f"""
    s AS ({_daily_meals_sql("meal_claims")}), t AS ({_daily_meals_sql("claims_target")}),
    differences AS (
        SELECT row_no, column_no, s.cell AS source_value, t.cell AS target_value
        FROM s FULL JOIN t USING (row_no, column_no) WHERE s.cell IS DISTINCT FROM t.cell
    )"""

DIFF_CELLS = f"WITH {_DAILY_DIFFERENCES} SELECT * FROM differences"

VERDICT_PER_TOLERANCE = f"""
WITH {_DAILY_DIFFERENCES},
gaps AS (SELECT {form.number("source_value")} AS x, {form.number("target_value")} AS y FROM differences)
SELECT tolerance, (SELECT count(DISTINCT row_no) FROM s) AS source_rows,
       (SELECT count(DISTINCT row_no) FROM t) AS target_rows,
       NOT EXISTS (FROM gaps WHERE (tolerance = 'rel_1e4' AND abs(x - y) <= abs(x) * 1e-4) IS NOT TRUE) AS matched
FROM (SELECT unnest(['abs_1e9', 'abs_1e9_bool', 'abs_1e6', 'rel_1e4', 'typed_1e6']) AS tolerance)
"""

RECONCILE_TOTALS = """
WITH s AS (SELECT cds_code, count(*) AS n, sum(meals) AS meals, sum(amount) AS amount FROM meal_claims GROUP BY 1),
t AS (SELECT cds_code, count(*) AS n, sum(meals) AS meals, sum(amount) AS amount FROM claims_target GROUP BY 1)
SELECT coalesce(s.cds_code, t.cds_code) AS cds_code, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       s.meals::BIGINT AS source_meals, t.meals::BIGINT AS target_meals,
       s.amount::DECIMAL(34, 4) AS source_amount, t.amount::DECIMAL(34, 4) AS target_amount,
       s.n IS NOT DISTINCT FROM t.n AND s.meals IS NOT DISTINCT FROM t.meals
           AND s.amount IS NOT DISTINCT FROM t.amount AS matched
FROM s FULL JOIN t ON s.cds_code IS NOT DISTINCT FROM t.cds_code
"""


def _top_claims_sql(table: str) -> str:
    return f"""
    SELECT county, claim_id, min(place)::INT AS place, arg_min(amount, place) AS amount
    FROM (
        SELECT county, claim_id, amount, rank() OVER (PARTITION BY county ORDER BY amount DESC) AS place
        FROM {table} JOIN schools USING (cds_code) WHERE amount IS NOT NULL QUALIFY place <= 5
    )
    GROUP BY county, claim_id"""


RECONCILE_TOP_CLAIMS = f"""
WITH s AS ({_top_claims_sql("meal_claims")}), t AS ({_top_claims_sql("claims_target")})
SELECT coalesce(s.county, t.county) AS county, coalesce(s.claim_id, t.claim_id) AS claim_id,
       s.place AS source_rank, t.place AS target_rank, s.amount AS source_amount, t.amount AS target_amount,
       coalesce(s.place = t.place AND s.amount = t.amount, false) AS matched
FROM s FULL JOIN t ON s.county IS NOT DISTINCT FROM t.county AND s.claim_id IS NOT DISTINCT FROM t.claim_id
"""
