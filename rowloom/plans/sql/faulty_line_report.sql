SELECT source_table, line_id, batch_no, status AS line_status, key_status, line
FROM (SELECT 'pessoa' AS source_table, * FROM pessoa_records
      UNION ALL BY NAME SELECT 'score1' AS source_table, * FROM score1_records
      UNION ALL BY NAME SELECT 'pessoa_changes' AS source_table, * FROM pessoa_changes_records)
WHERE status != 'valid' OR key_status != 'ok'
