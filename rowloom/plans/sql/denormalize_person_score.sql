SELECT pessoa_id, pessoa_nome, pessoa_doc, pessoa_score, score1_score1 FROM pairs
