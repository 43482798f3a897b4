WITH history AS (
    SELECT *, row_number() OVER (ORDER BY is_change, changed_at NULLS FIRST, line_id) AS n
    FROM (SELECT *, false AS is_change FROM pessoa_records
          UNION ALL BY NAME SELECT *, true AS is_change FROM pessoa_changes_records)
    WHERE id IS NOT NULL
), earlier AS (
    SELECT id, arg_max(COLUMNS(['nome', 'doc', 'score', 'city']), n)
    FROM history WHERE NOT is_change GROUP BY id
), later AS (
    SELECT id, arg_max(COLUMNS(['nome', 'doc', 'score', 'city']), n) FROM history GROUP BY id
)
SELECT l.id AS pessoa_id, if(e.id IS NULL, 'inserted', 'updated') AS difference,
       CASE WHEN e.id IS NOT NULL THEN concat_ws(',',
           CASE WHEN e.nome IS DISTINCT FROM l.nome THEN 'nome' END,
           CASE WHEN e.doc IS DISTINCT FROM l.doc THEN 'doc' END,
           CASE WHEN e.score IS DISTINCT FROM l.score THEN 'score' END,
           CASE WHEN e.city IS DISTINCT FROM l.city THEN 'city' END) END AS changed_fields,
       e.score AS old_score, l.score AS new_score
FROM later l LEFT JOIN earlier e ON e.id = l.id
WHERE changed_fields IS DISTINCT FROM ''
