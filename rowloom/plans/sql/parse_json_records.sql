SELECT line_id, id AS pessoa_id, nome AS pessoa_nome, doc AS pessoa_doc, score AS pessoa_score,
       income AS pessoa_income, active AS pessoa_active
FROM pessoa_records
