SELECT id AS pessoa_id, count(*) AS record_count,
       count(DISTINCT (nome, doc, score)) AS version_count,
       nullif(concat_ws(',', CASE WHEN count(DISTINCT [nome]) > 1 THEN 'nome' END,
                             CASE WHEN count(DISTINCT [doc]) > 1 THEN 'doc' END,
                             CASE WHEN count(DISTINCT [score]) > 1
                                  THEN 'score' END), '') AS differing_fields,
       max(line_id) AS last_line_id
FROM pessoa_records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
