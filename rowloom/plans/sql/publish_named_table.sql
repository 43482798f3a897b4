SELECT unnest(['appended',
               if(score1_batch_no = (SELECT max(batch_no) FROM score1), 'replaced', 'created')])
           AS stage,
       pessoa_id, pessoa_nome, pessoa_doc, pessoa_score, score1_score1
FROM pairs
