SELECT source_table, field, lower(token) AS kind, count(*) AS value_count,
       count(DISTINCT line_id) AS line_count, min(line_id) AS first_line_id
FROM (SELECT 'pessoa' AS source_table, * FROM pessoa_members
      UNION ALL SELECT 'score1', * FROM score1_members)
WHERE token IN ('NULL', 'OBJECT', 'ARRAY')
GROUP BY ALL
