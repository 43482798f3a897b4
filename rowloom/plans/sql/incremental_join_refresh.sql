SELECT pessoa_line_id, score1_line_id, pessoa_id, pessoa_nome, pessoa_doc, pessoa_score,
       score1_score1, pessoa_batch_no = newest OR score1_batch_no = newest AS is_new
FROM pairs
