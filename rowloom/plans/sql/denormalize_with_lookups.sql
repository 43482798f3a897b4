WITH names AS (
    SELECT id, min(name) AS label FROM city_records GROUP BY id HAVING count(DISTINCT name) = 1
), titles AS (
    SELECT id, min(title) AS label
    FROM occupation_records GROUP BY id HAVING count(DISTINCT title) = 1
)
SELECT pessoa_id, pessoa_nome,
       coalesce(home.label, pairs.city::VARCHAR) AS pessoa_city,
       coalesce(birth.label, birth_city::VARCHAR) AS pessoa_birth_city,
       coalesce(titles.label, pairs.occupation::VARCHAR) AS pessoa_occupation,
       pessoa_score, score1_score1
FROM pairs
LEFT JOIN names home ON home.id = pairs.city
LEFT JOIN names birth ON birth.id = birth_city
LEFT JOIN titles ON titles.id = pairs.occupation
