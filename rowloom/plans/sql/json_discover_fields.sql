SELECT source_table, field,
       count(long_value) AS long_count, count(double_value) AS double_count,
       count(string_value) AS string_count, count(boolean_value) AS boolean_count,
       CASE count(*) WHEN long_count THEN 'bigint' WHEN long_count + double_count THEN 'double'
                     WHEN string_count THEN 'string' WHEN boolean_count THEN 'boolean'
                     ELSE 'variant' END AS column_type
FROM (SELECT 'pessoa' AS source_table, * FROM pessoa_fields
      UNION ALL SELECT 'score1', * FROM score1_fields
      UNION ALL SELECT 'pessoa_changes', * FROM pessoa_changes_fields)
GROUP BY source_table, field
