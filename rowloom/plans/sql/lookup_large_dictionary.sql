WITH names AS (
    SELECT id, min(nome) AS label FROM pessoa_records GROUP BY id HAVING count(DISTINCT nome) = 1
)
SELECT account_id, coalesce(h.label, person_id::VARCHAR) AS holder,
       coalesce(g.label, guarantor_id::VARCHAR) AS guarantor
FROM accounts LEFT JOIN names h ON h.id = person_id LEFT JOIN names g ON g.id = guarantor_id
