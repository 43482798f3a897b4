SELECT id, min(name) AS label
FROM city_records WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT name) = 1
