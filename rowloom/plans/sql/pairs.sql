-- Every pair of a person record and a score record with the same id.
pairs AS (
    SELECT p.line_id AS pessoa_line_id, s.line_id AS score1_line_id,
           p.batch_no AS pessoa_batch_no, s.batch_no AS score1_batch_no,
           p.id AS pessoa_id, p.nome AS pessoa_nome, p.doc AS pessoa_doc, p.score AS pessoa_score,
           p.city, p.birth_city, p.occupation,
           s.score1 AS score1_score1, s.doc AS score1_doc, s.model AS score1_model,
           (SELECT max(batch_no) FROM (FROM pessoa UNION ALL FROM score1)) AS newest
    FROM pessoa_records p JOIN score1_records s ON p.id = s.id
)
