SELECT source_table, id,
       CASE count(DISTINCT label) WHEN 0 THEN 'no_label' WHEN 1 THEN 'repeated'
                                  ELSE 'conflict' END AS fault,
       count(*) AS record_count
FROM (SELECT 'city' AS source_table, id, name AS label FROM city_records
      UNION ALL SELECT 'occupation', id, title FROM occupation_records
      UNION ALL SELECT 'pessoa', id, nome FROM pessoa_records)
WHERE id IS NOT NULL GROUP BY source_table, id HAVING count(*) > 1 OR count(label) = 0
