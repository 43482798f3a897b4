SELECT pessoa_line_id, score1_line_id, pessoa_id, pessoa_nome, pessoa_doc, pessoa_score,
       score1_score1
FROM pairs
