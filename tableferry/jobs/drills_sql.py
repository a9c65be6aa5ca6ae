"""DuckDB SQL for the expected results of the fault-injection drills, regardless of the number of restarts."""

STREAM_DATABASE = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, cds_code, count(*) AS row_count,
       sum(len(cells) - list_count(cells))::BIGINT AS null_cells
FROM (SELECT cds_code, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM {table})
GROUP BY cds_code""" for table in ("schools", "frpm", "meal_claims"))
