SELECT pessoa_id, pessoa_nome, pessoa_doc, pessoa_score, score1_score1
FROM pairs
WHERE pessoa_batch_no < newest OR score1_batch_no = newest
