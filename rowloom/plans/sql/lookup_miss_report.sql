WITH used AS (
    SELECT field, id, if(field = 'occupation', field, 'city') AS dictionary,
           count(*) AS record_count
    FROM (UNPIVOT (SELECT city, birth_city, occupation FROM pessoa_records)
          ON city, birth_city, occupation INTO NAME field VALUE id)
    GROUP BY ALL
), known AS (
    SELECT 'city' AS dictionary, id, count(DISTINCT name) AS labels FROM city_records GROUP BY id
    UNION ALL SELECT 'occupation', id, count(DISTINCT title) FROM occupation_records GROUP BY id
)
SELECT field, id AS missed_id,
       CASE WHEN labels IS NULL THEN 'absent' WHEN labels = 0 THEN 'no_label'
            ELSE 'conflict' END AS cause,
       record_count
FROM used LEFT JOIN known USING (dictionary, id)
WHERE labels IS DISTINCT FROM 1
