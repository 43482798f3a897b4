WITH states AS (
    SELECT id, min(state) AS state FROM city_records GROUP BY id HAVING count(DISTINCT state) = 1
)
SELECT CASE grouping(state, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            ELSE 'total' END AS grain,
       state, city_id, count(*) AS pair_count, count(DISTINCT pessoa_id) AS person_count,
       avg(pessoa_score) AS mean_score, avg(score1_score1) AS mean_score1
FROM (SELECT *, pairs.city AS city_id FROM pairs) LEFT JOIN states ON states.id = city_id
GROUP BY ROLLUP (state, city_id) HAVING count(*) > 0
