"""DuckDB SQL fragments for cleaning and parsing strings, shared by the ``*_sql`` modules."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\x{9}-\x{d} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NULL_MARKER_LIST = r"('', '\N', '\\N')"
SPECIAL_FLOAT_LIST = "('NaN', 'Infinity', '-Infinity')"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def null_if_marker(text: str) -> str:
    return f"CASE WHEN {strip(text)} NOT IN {NULL_MARKER_LIST} THEN {text} END"


def unless_broad_marker(text: str) -> str:
    cleaned = rf"nullif(replace(replace({strip(text)}, '\\N', ''), '\N', ''), '')"
    return rf"CASE WHEN {strip(text)} NOT IN ('', 'NULL', 'null', '\N', 'N/A', 'NA') THEN {cleaned} END"


def truthy(text: str) -> str:
    return f"(lower({text}) IN ('true', '1', 't', 'y', 'yes'))"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({strip(text)}, '[+-]?[0-9]+') THEN TRY_CAST({strip(text)} AS BIGINT) END"


def number(text: str) -> str:
    parsed = f"TRY_CAST({strip(text)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip(text)}, '{NUMBER_PATTERN}') AND isfinite({parsed}) THEN {parsed} END"


def number_or_special(text: str) -> str:
    is_non_finite = (
        f"regexp_full_match(lower({strip(text)}), '[+-]?(nan|inf|infinity)')"
    )
    return f"CASE WHEN {is_non_finite} THEN TRY_CAST({strip(text)} AS DOUBLE) ELSE {number(text)} END"


def date(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}"
    parsed = f"try_strptime({strip(text)}, ['%Y-%m-%d', '%Y/%m/%d', '%m/%d/%Y'])::DATE"
    return f"CASE WHEN regexp_full_match({strip(text)}, '{pattern}') AND year({parsed}) > 0 THEN {parsed} END"


def timestamp_ntz(text: str) -> str:
    parsed = f"TRY_CAST(left({strip(text)}, 19) AS TIMESTAMP)"
    return f"CASE WHEN regexp_full_match({strip(text)}, '{_TIMESTAMP_PATTERN}') AND year({parsed}) > 0 THEN {parsed} END"


def utc_clock(text: str) -> str:
    local_ts = (
        f"TRY_CAST(regexp_extract({strip(text)}, '^.{{19}}[.0-9]*') AS TIMESTAMP)"
    )
    offset = rf"TRY_CAST(ltrim(regexp_extract({strip(text)}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL)"
    return f"CASE WHEN {timestamp_ntz(text)} IS NOT NULL THEN {local_ts} - coalesce({offset}, INTERVAL 0 MINUTE) END"


def is_json(text: str) -> str:
    """Build a strict JSON check that rejects NaN, Infinity and trailing commas, which DuckDB's parser accepts."""
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"(json_valid({strip(text)}) AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]'))"


def parse_failed(text: str, parsed: str) -> str:
    return f"({text} IS NOT NULL AND {parsed} IS NULL)"


def csv_file_ctes(*file_names: str) -> str:
    """Build CTEs that parse CSVs into ``files`` (``header``, ``body``) and ``records`` (``cells``, ``record_no``)."""
    return rf"""
    parsed AS (
        SELECT folder, file_name, [
            [
                CASE WHEN cell LIKE '"%' THEN replace(substring(cell, 2, length(cell) - 2), '""', '"') ELSE cell END
                FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
            ]
            FOR line IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+')
        ] AS lines
        FROM inbox_files WHERE file_name IN ({", ".join(f"'{name}'" for name in file_names)})
    ),
    files AS (SELECT folder, file_name, coalesce(lines[1], []) AS header, lines[2:] AS body FROM parsed),
    records AS (
        SELECT folder, file_name, header, len(body) AS total_rows,
               unnest(body) AS cells, generate_subscripts(body, 1) AS record_no
        FROM files
    )"""


def cell_by_header(name: str) -> str:
    """Build an expression that looks up a ``records`` field by header name, giving null if empty or missing."""
    return f"nullif(cells[list_position(header, '{name}')], '')"


INSPECTION_RECORDS = f"""{csv_file_ctes("inspections.csv")},
    cleaned AS (
        SELECT folder, record_no,
               replace({cell_by_header("inspection_id")}, chr(13), '') AS id_text,
               replace({cell_by_header("cds_code")}, chr(13), '') AS cds_code,
               replace({cell_by_header("visited_on")}, chr(13), '') AS day_text,
               replace({cell_by_header("score")}, chr(13), '') AS score_text,
               replace({cell_by_header("passed")}, chr(13), '') AS passed,
               replace({cell_by_header("findings")}, chr(13), '') AS findings
        FROM records
    ),
    inspections AS (
        SELECT folder, record_no, {integer("id_text")} AS inspection_id, cds_code, {date("day_text")} AS visited_on,
               {number("score_text")} AS score, passed, findings,
               {parse_failed("id_text", "inspection_id")} OR {parse_failed("day_text", "visited_on")}
                   OR ({parse_failed("score_text", "score")} AND score_text NOT IN {SPECIAL_FLOAT_LIST}) AS rejected
        FROM cleaned
    )"""

_JSON_STRING = "coalesce(to_json({})::VARCHAR, 'null')"

CONFORMED_CLAIMS = f"""
    SELECT * REPLACE (
        make_timestamp(epoch_us(submitted_at)) + to_minutes(coalesce(utc_offset_min, 0)) AS submitted_at,
        amount::VARCHAR AS amount,
        approved::TINYINT AS approved,
        '[' || array_to_string([{_JSON_STRING.format("item")} FOR item IN allergens], ', ') || ']' AS allergens,
        '[' || array_to_string([{_JSON_STRING.format("item")} FOR item IN daily_counts], ', ') || ']' AS daily_counts,
        CASE WHEN kitchen IS NOT NULL THEN
            '{{"site": ' || {_JSON_STRING.format("kitchen.site")}
            || ', "seats": ' || {_JSON_STRING.format("kitchen.seats")} || '}}'
        END AS kitchen
    )
    FROM meal_claims"""


def unpivot_ctes(*tables: str) -> str:
    """Build the CTEs ``columns`` (column metadata) and ``cells`` (values unpivoted as strings) for the given tables."""
    columns_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, name AS column_name, (cid + 1)::INT AS ordinal, type "
        f"FROM pragma_table_info('{table}')"
        for table in tables
    )
    cells_sql = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) "
        "UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))"
        for table in tables
    )
    return f"""
    columns AS ({columns_sql}),
    cells AS (
        SELECT * FROM columns LEFT JOIN (SELECT *, true AS present FROM ({cells_sql})) USING (table_name, column_name)
    )"""
