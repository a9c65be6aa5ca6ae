"""DuckDB SQL for the expected results of the analytical query jobs."""

import string

from tableferry.jobs import forms_sql as form

FILTER_PROJECT = """
SELECT cds_code, academic_year, school_name, enrollment_5_17, free_meal_5_17 / enrollment_5_17 AS free_rate
FROM frpm
WHERE isfinite(free_meal_5_17) AND enrollment_5_17 BETWEEN 100 AND 2000 AND (option_type = 'Evening' OR charter_yn = 1)
"""

_FOLD_ASCII = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

PATTERN_MATCH = f"""
WITH tests AS (
    SELECT kind, unnest(['zeb%', '%mir', '%Zébr_k%']) AS pattern
    FROM (SELECT unnest(['like', 'like_ascii', 'ilike']) AS kind)
    UNION ALL SELECT 'similar', '(Zeb|Kelv)%(mir|tul)'
)
SELECT kind, pattern, count(row_no) AS matching_rows, min(row_no) AS first_row_no
FROM tests LEFT JOIN roster_export ON CASE kind
    WHEN 'like' THEN pupil_name LIKE pattern
    WHEN 'like_ascii' THEN translate(pupil_name, {_FOLD_ASCII}) LIKE translate(pattern, {_FOLD_ASCII})
    WHEN 'ilike' THEN lower(pupil_name) LIKE lower(pattern)
    ELSE regexp_full_match(pupil_name, '(?s)(Zeb|Kelv).*(mir|tul)') END
GROUP BY kind, pattern
"""

NULL_SAFE_COMPARE = """
SELECT county, count(*) FILTER (city IS DISTINCT FROM mail_city) AS distinct_rows,
       count(*) FILTER (city IS NOT DISTINCT FROM mail_city) AS not_distinct_rows,
       count(*) FILTER (city <> mail_city) AS unequal_rows
FROM schools GROUP BY county
"""

AFFINITY_COMPARE = """
SELECT county_code, count(*) FILTER (low_grade = '9' AND high_grade = '12') AS grades_9_to_12,
       count(*) FILTER (high_grade < '8') AS high_below_8,
       count(*) FILTER (academic_year BETWEEN '2022' AND '2023') AS years_in_range,
       count(*) FILTER (charter_yn = 1) AS charters
FROM frpm GROUP BY county_code
"""

INNER_JOIN = """
SELECT claim_id, cds_code, meals, school, county, avg_scr_math
FROM meal_claims JOIN schools USING (cds_code) JOIN satscores ON cds = cds_code
"""

LEFT_JOIN = """
SELECT s.cds_code, school, phone, f.cds_code IS NOT NULL AS has_counts, academic_year, enrollment_k12
FROM schools s LEFT JOIN frpm f ON f.cds_code = s.cds_code WHERE year(open_date) > 1991 OR year(closed_date) < 2000
"""

DERIVED_JOIN = """
SELECT DISTINCT adm_fname1, district, name_count
FROM schools JOIN (
    SELECT adm_fname1, count(*) AS name_count FROM schools WHERE adm_fname1 IS NOT NULL
    GROUP BY adm_fname1 ORDER BY name_count DESC, adm_fname1 LIMIT 2
) USING (adm_fname1)
"""

SCALAR_SUBQUERY = """
WITH gaps AS (
    SELECT cds_code, academic_year, county, school, enrollment_k12 - enrollment_5_17 AS gap
    FROM frpm JOIN schools USING (cds_code) WHERE isfinite(enrollment_k12) AND isfinite(enrollment_5_17)
)
SELECT *, (SELECT avg(gap) FROM gaps) AS mean_gap FROM gaps
WHERE gap > (SELECT avg(gap) FROM gaps) AND county = (
    SELECT county FROM schools WHERE status_type = 'Closed' AND county IS NOT NULL
    GROUP BY county ORDER BY count(*) DESC, county LIMIT 1
)
"""

SEMI_ANTI_JOIN = """
WITH refused AS (SELECT cds_code FROM meal_claims WHERE NOT approved)
SELECT cds_code, EXISTS (SELECT 1 FROM refused r WHERE r.cds_code = s.cds_code) AS exists_match,
       NOT EXISTS (SELECT 1 FROM refused r WHERE r.cds_code = s.cds_code) AS not_exists_match,
       cds_code IN (SELECT * FROM refused) AS in_match, cds_code NOT IN (SELECT * FROM refused) AS not_in_match
FROM schools s
"""

GLOBAL_AGGREGATE = """
SELECT count(*) AS claims, count(meals) AS claims_with_meals, count(DISTINCT cds_code) AS distinct_schools,
       count(DISTINCT claim_uuid) AS distinct_tokens, sum(meals)::BIGINT AS total_meals, avg(meals) AS mean_meals,
       sum(amount)::DECIMAL(34, 4) AS total_amount, min(served_on) AS first_day, max(served_on) AS last_day,
       min(meal_type) AS lowest_meal_type
FROM meal_claims
"""

GROUP_HAVING = """
SELECT district_name, charter_funding_type, count(*) AS row_count, count(DISTINCT cds) AS school_count,
       sum(avg_scr_math) / count(*) AS mean_math
FROM frpm JOIN satscores ON cds = cds_code GROUP BY district_name, charter_funding_type HAVING mean_math > 400
"""

DISTINCT_VALUES = "SELECT meal_type, approved, count(DISTINCT cds_code) AS schools FROM meal_claims GROUP BY ALL"

CONDITIONAL_RATIO = """
SELECT county, count(*) FILTER (funding_type = 'Local') AS local_schools,
       count(*) FILTER (funding_type <> 'Local') AS other_schools,
       100 * local_schools / nullif(other_schools, 0) AS percentage
FROM schools WHERE charter = 1 GROUP BY county
"""

STRING_AGGREGATE = """
SELECT district, string_agg(school, ', ' ORDER BY school) AS school_names, count(school) AS name_count
FROM schools GROUP BY district
"""

RANK_ROWS = """
SELECT claim_id, meals, rank() OVER by_meals AS meals_rank, dense_rank() OVER by_meals AS meals_dense_rank,
       row_number() OVER (ORDER BY meals DESC NULLS LAST, claim_id) AS row_position
FROM meal_claims WINDOW by_meals AS (ORDER BY meals DESC NULLS LAST)
"""

TOP_N_PER_GROUP = """
SELECT claim_id, cds_code, meals,
       (rank() OVER (PARTITION BY cds_code ORDER BY meals DESC NULLS LAST))::INT AS meals_rank
FROM meal_claims QUALIFY meals_rank <= 5
"""

TOP_K = """
SELECT (row_number() OVER (ORDER BY high_rate DESC NULLS LAST, cds_code))::INT AS place, *
FROM (
    SELECT cds_code, school, phone, num_ge1500 / nullif(num_tst_takr, 0) AS high_rate
    FROM satscores JOIN schools ON cds = cds_code
)
QUALIFY place <= 3
"""

LIMIT_OFFSET = """
SELECT (row_number() OVER (ORDER BY sum(meals) DESC NULLS LAST, cds_code))::INT AS place, cds_code,
       sum(meals)::BIGINT AS total_meals
FROM meal_claims WHERE cds_code IS NOT NULL GROUP BY cds_code ORDER BY place LIMIT 10 OFFSET 20
"""

NULL_ORDERING = """
SELECT 'sqlite' AS dialect, cds, avg_scr_read,
       row_number() OVER (ORDER BY avg_scr_read NULLS FIRST, cds) AS asc_position,
       row_number() OVER (ORDER BY avg_scr_read DESC NULLS LAST, cds) AS desc_position
FROM satscores
UNION ALL
SELECT 'postgresql', cds, avg_scr_read, row_number() OVER (ORDER BY avg_scr_read NULLS LAST, cds),
       row_number() OVER (ORDER BY avg_scr_read DESC NULLS FIRST, cds)
FROM satscores
"""

ARITHMETIC = """
SELECT claim_id, a + b AS total, a * b AS product, abs(a - b) AS distance,
       trunc(a / nullif(b, 0))::BIGINT AS whole_quotient, a / nullif(b, 0) AS real_quotient
FROM (SELECT claim_id, meals::BIGINT AS a, sittings::BIGINT AS b FROM meal_claims)
"""

CASTS = rf"""
WITH prefixes AS (
    SELECT *, regexp_extract(days_present, '^[\t-\r ]*([+-]?[0-9]+)', 1) AS digits,
           regexp_extract(score, '^[\t-\r ]*({form.NUMBER_PATTERN})', 1) AS figure
    FROM roster_export
)
SELECT row_no, {form.integer("days_present")} AS safe_int,
       CASE WHEN digits = '' THEN 0 WHEN digits IS NOT NULL THEN coalesce(
           TRY_CAST(digits AS BIGINT), if(digits LIKE '-%', -9223372036854775808, 9223372036854775807)
       ) END::BIGINT AS lenient_int,
       {form.number("score")} AS safe_real, if(figure = '', 0, TRY_CAST(figure AS DOUBLE)) AS lenient_real
FROM prefixes
"""

CONDITIONALS = """
SELECT claim_id,
       CASE WHEN meals < 0 THEN 'correction' WHEN meals < 50 THEN 'small' WHEN meals >= 50 THEN 'large'
            ELSE 'unknown' END AS size_class,
       if(approved, meals, 0) AS payable_meals
FROM meal_claims
"""

# DuckDB lowercases per character; the dotted capital I and the final sigma need full Unicode case mapping.
STRING_FUNCTIONS = r"""
SELECT cds_code, adm_fname1 || ' ' || adm_lname1 AS admin_name, left(zip, 5) AS zip5,
       instr(adm_email1, '@')::INT AS at_position, length(school)::INT AS name_length,
       lower(regexp_replace(replace(city, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS city_lower
FROM schools
"""

DATE_PARTS = """
SELECT day AS submitted_day, strftime(day, '%Y') AS year_text, year(day)::INT AS year_number, count(*) AS claims,
       count(*) FILTER (served_on = day) AS served_same_day,
       count(*) FILTER (year(served_on) < year(day)) AS served_earlier_year
FROM (SELECT make_timestamp(epoch_us(submitted_at))::DATE AS day, served_on FROM meal_claims)
WHERE day >= DATE '2024-01-01' GROUP BY day
"""

DATE_PARSE_TRUNC = f"""
SELECT date_trunc('month', {form.date("enrolled_on")})::DATE AS enrolled_month, count(*) AS pupils,
       max({form.utc_clock("updated_at")})::DATE AS last_update_day
FROM roster_export GROUP BY enrolled_month
"""

CURRENT_TIME_FILTER = """
SELECT CASE WHEN submitted_at > now() THEN 'future' WHEN submitted_at <= now() THEN 'past' ELSE 'unknown' END AS period,
       count(*) AS claims, min(submitted_at) AS earliest, max(submitted_at) AS latest
FROM meal_claims GROUP BY period
"""


def _json_scalar_sql(path: str) -> str:
    return f"if(json_type(document, '{path}') IN ('OBJECT', 'ARRAY'), NULL, json_extract_string(document, '{path}'))"


JSON_EXTRACT = f"""
SELECT claim_id, {_json_scalar_sql("$.channel")} AS channel, {_json_scalar_sql("$.audit.level")} AS audit_level,
       {_json_scalar_sql("$.audit.passed")} AS audit_passed, {_json_scalar_sql("$.flags[0]")} AS first_flag
FROM (SELECT claim_id, if({form.is_json("details")}, {form.strip("details")}, NULL) AS document FROM meal_claims)
"""

ARRAY_ANY_ALL = """
SELECT claim_id, if(allergens IS NULL, NULL, 'milk' = ANY (SELECT unnest(allergens))) AS any_milk,
       if(allergens IS NULL, NULL, 'milk' <> ALL (SELECT unnest(allergens))) AS none_milk,
       CASE WHEN list_min(daily_counts) <= 10 THEN false
            WHEN list_count(daily_counts) = len(daily_counts) THEN true END AS all_above_10
FROM meal_claims
"""
