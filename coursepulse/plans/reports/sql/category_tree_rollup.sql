WITH RECURSIVE lineage AS (
    SELECT id AS node, id AS ancestor, parent FROM course_categories
    UNION
    SELECT node, k.id, k.parent FROM lineage JOIN course_categories k ON k.id = lineage.parent
),
positions AS (
    SELECT node AS category_id, max(ancestor) FILTER (k.id IS NULL) AS root_id,
           CASE WHEN root_id IS NOT NULL THEN count(*)::INTEGER END AS tree_depth
    FROM lineage LEFT JOIN course_categories k ON k.id = lineage.parent GROUP BY node
),
subtrees AS (
    SELECT ancestor AS category_id, count(DISTINCT node) AS categories,
           count(DISTINCT c.id) AS courses, count(e.courseid) AS events,
           count(DISTINCT e.userid) AS learners
    FROM lineage
    LEFT JOIN courses c ON c.category = node
    LEFT JOIN learning_events e ON e.courseid = c.id
    GROUP BY ancestor
)
FROM positions JOIN subtrees USING (category_id)
