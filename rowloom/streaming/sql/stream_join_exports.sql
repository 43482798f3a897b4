SELECT pessoa_line_id, score1_line_id, pessoa_id, pessoa_nome, pessoa_doc, pessoa_score,
       score1_score1, greatest(pessoa_batch_no::BIGINT - score1_batch_no, 0) AS batches_waited
FROM pairs
