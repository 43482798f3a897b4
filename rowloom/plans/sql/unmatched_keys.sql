SELECT id, min(source_table) AS source_table, count(*) AS record_count,
       min(line_id) AS first_line_id, max(batch_no) AS last_batch_no
FROM (SELECT 'pessoa' AS source_table, id, line_id, batch_no FROM pessoa_records
      UNION ALL SELECT 'score1', id, line_id, batch_no FROM score1_records)
WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT source_table) = 1
