SELECT line_id, status, id AS score1_id, doc AS score1_doc, score1 AS score1_score1
FROM score1_records
