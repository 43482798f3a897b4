SELECT line_id, object_count, id AS change_id, nome AS change_nome, score AS change_score,
       city AS change_city
FROM pessoa_changes_records
