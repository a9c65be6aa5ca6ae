"""DuckDB SQL for the expected results of the catalog jobs."""

from tableferry.plans.type_map import SOURCE_TYPES

_USER_COLUMNS = "user_columns AS (FROM catalog_columns WHERE table_schema = 'public' AND table_type = 'BASE TABLE')"

SCAN_CATALOG = f"""
WITH {_USER_COLUMNS}
SELECT db_id, table_name, column_name, ordinal_position,
       upper(data_type) || if(char_max_len > 0, '(' || char_max_len || ')', '') AS declared_type,
       is_nullable IS DISTINCT FROM 'NO' AS nullable, column_default, pk_position IS NOT NULL AS in_primary_key,
       coalesce((
           SELECT list_sort(list(DISTINCT foreign_table_name || '.' || foreign_column_name)) FROM catalog_fks f
           WHERE f.db_id = c.db_id AND f.table_name = c.table_name AND f.column_name = c.column_name
       ), []) AS refers_to
FROM user_columns c
"""

LOAD_WAVES = f"""
WITH RECURSIVE {_USER_COLUMNS},
listed AS (SELECT DISTINCT db_id, table_name FROM user_columns),
links AS (
    SELECT DISTINCT f.db_id, f.table_name, f.foreign_table_name AS parent
    FROM catalog_fks f JOIN listed c USING (db_id, table_name)
    JOIN listed p ON p.db_id = f.db_id AND p.table_name = f.foreign_table_name
),
reach(db_id, table_name, reached) AS (
    SELECT db_id, table_name, table_name FROM listed
    UNION SELECT r.db_id, r.table_name, l.parent
    FROM reach r JOIN links l ON l.db_id = r.db_id AND l.table_name = r.reached
),
grouped AS (
    SELECT up.db_id, up.table_name, (count(*) - 1)::INT AS ancestor_count, min(back.table_name) AS group_name,
           count(back.table_name)::INT AS group_size
    FROM reach up LEFT JOIN reach back
      ON back.db_id = up.db_id AND back.table_name = up.reached AND back.reached = up.table_name
    GROUP BY up.db_id, up.table_name
),
group_links AS (
    SELECT DISTINCT l.db_id, c.group_name AS child, p.group_name AS parent
    FROM links l JOIN grouped c USING (db_id, table_name)
    JOIN grouped p ON p.db_id = l.db_id AND p.table_name = l.parent
    WHERE c.group_name <> p.group_name
),
depths(db_id, group_name, depth) AS (
    SELECT db_id, group_name, 1 FROM grouped
    UNION SELECT d.db_id, l.child, d.depth + 1
    FROM depths d JOIN group_links l ON l.db_id = d.db_id AND l.parent = d.group_name
)
SELECT db_id, table_name, ancestor_count, group_name, group_size, max(depth) AS wave
FROM grouped JOIN depths USING (db_id, group_name) GROUP BY ALL
"""

ALIGN_FOREIGN_KEYS = f"""
WITH RECURSIVE {_USER_COLUMNS},
nodes AS (
    SELECT *, lower(udt_name) AS type, row_number() OVER (ORDER BY db_id, table_name, column_name) AS id
    FROM user_columns
),
links AS (
    SELECT unnest([c.id, p.id]) AS here, unnest([p.id, c.id]) AS there
    FROM catalog_fks f JOIN nodes c USING (db_id, table_name, column_name)
    JOIN nodes p ON p.db_id = f.db_id AND p.table_name = f.foreign_table_name AND p.column_name = f.foreign_column_name
),
reach(id, member) AS (
    SELECT here, here FROM links UNION SELECT r.id, l.there FROM reach r JOIN links l ON l.here = r.member
)
SELECT n.db_id, n.table_name, n.column_name, count(*)::INT AS group_size,
       CASE WHEN count(m.type) < count(*) THEN NULL
            WHEN bool_and(m.type IN ('int2', 'int4', 'int8')) THEN max(m.type)
            WHEN bool_and(m.type IN ('varchar', 'bpchar', 'text')) THEN
                if(bool_or(m.type = 'text' OR m.char_max_len IS NULL), 'text', 'varchar(' || max(m.char_max_len) || ')')
            WHEN count(DISTINCT m.type) = 1 THEN max(m.type)
       END AS aligned_type
FROM reach r JOIN nodes n ON n.id = r.id JOIN nodes m ON m.id = r.member
GROUP BY n.db_id, n.table_name, n.column_name
"""

MAP_COLUMN_TYPES = f"""
WITH {_USER_COLUMNS},
type_map(name, target) AS (
    VALUES {", ".join(str((name, target)) for target, names in SOURCE_TYPES.items() for name in names)}
)
SELECT db_id, table_name, column_name,
       CASE WHEN starts_with(udt_name, '_') THEN 'LONGTEXT'
            ELSE coalesce(underlying.target, declared.target, if(lower(data_type) = 'char', 'TEXT', 'LONGTEXT'))
       END AS target_type,
       pk_position IS NOT NULL AS not_null
FROM user_columns LEFT JOIN type_map underlying ON underlying.name = lower(udt_name)
LEFT JOIN type_map declared ON declared.name = lower(data_type)
"""
