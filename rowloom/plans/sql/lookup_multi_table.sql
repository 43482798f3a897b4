WITH names AS (
    SELECT id, min(name) AS label FROM city_records GROUP BY id HAVING count(DISTINCT name) = 1
), codes AS (
    SELECT id, min(code) AS label FROM city_records GROUP BY id HAVING count(DISTINCT code) = 1
), titles AS (
    SELECT id, min(title) AS label
    FROM occupation_records GROUP BY id HAVING count(DISTINCT title) = 1
)
SELECT line_id, p.id AS pessoa_id, coalesce(names.label, p.city::VARCHAR) AS pessoa_city,
       coalesce(codes.label, birth_city::VARCHAR) AS pessoa_birth_city,
       coalesce(titles.label, p.occupation::VARCHAR) AS pessoa_occupation
FROM pessoa_records p
LEFT JOIN names ON names.id = p.city
LEFT JOIN codes ON codes.id = birth_city
LEFT JOIN titles ON titles.id = p.occupation
