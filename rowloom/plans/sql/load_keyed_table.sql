WITH names AS (
    SELECT id, min(name) AS label FROM city_records GROUP BY id HAVING count(DISTINCT name) = 1
)
SELECT p.id AS pessoa_id, nome AS pessoa_nome, coalesce(home.label, p.city::VARCHAR) AS pessoa_city,
       coalesce(birth.label, birth_city::VARCHAR) AS pessoa_birth_city, key_status
FROM pessoa_records p
LEFT JOIN names home ON home.id = p.city
LEFT JOIN names birth ON birth.id = birth_city
