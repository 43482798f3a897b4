WITH names AS (
    SELECT id, min(name) AS label FROM city_records GROUP BY id HAVING count(DISTINCT name) = 1
)
SELECT line_id, batch_no, p.id AS pessoa_id, nome AS pessoa_nome, doc AS pessoa_doc,
       score AS pessoa_score, coalesce(label, p.city::VARCHAR) AS pessoa_city
FROM pessoa_records p LEFT JOIN names ON names.id = p.city
WHERE p.id IS NOT NULL
