WITH versions AS (
    SELECT 'deleted' AS alone, * FROM (${platform_rows})
    UNION ALL BY NAME SELECT 'inserted' AS alone, * FROM (WITH ${later_database} FROM (${platform_rows}))
),
cells AS (
    SELECT table_name, id::BIGINT AS id, cell, if(count(*) = 1, min(alone), 'updated') AS change,
           (count(content) = 1 OR min(content) <> max(content))
               AND cell NOT IN ('password', 'secret') AS differs
    FROM (SELECT COLUMNS(*)::VARCHAR FROM versions)
    UNPIVOT INCLUDE NULLS (content FOR cell IN (COLUMNS(* EXCLUDE (alone, table_name, id))))
    GROUP BY table_name, id, cell
)
SELECT table_name, id, change,
       string_agg(cell, ',' ORDER BY cell) FILTER (differs AND change = 'updated') AS changed_columns
FROM cells GROUP BY table_name, id, change HAVING change <> 'updated' OR bool_or(differs)
