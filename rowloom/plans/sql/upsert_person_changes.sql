WITH history AS (
    SELECT *, row_number() OVER (ORDER BY is_change, changed_at NULLS FIRST, line_id) AS n
    FROM (SELECT *, false AS is_change FROM pessoa_records
          UNION ALL BY NAME SELECT *, true AS is_change FROM pessoa_changes_records)
)
SELECT id AS pessoa_id, arg_max(nome, n) AS pessoa_nome, arg_max(doc, n) AS pessoa_doc,
       arg_max(score, n) AS pessoa_score, arg_max(city, n) AS pessoa_city,
       bool_and(is_change) AS inserted
FROM history WHERE id IS NOT NULL GROUP BY id
