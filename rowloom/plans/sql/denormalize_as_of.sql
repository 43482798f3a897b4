SELECT s.line_id AS score1_line_id, s.id AS score1_id, s.scored_at AS score1_scored_at,
       s.score1 AS score1_score1, version_no, pessoa_nome, pessoa_doc, pessoa_score, pessoa_city
FROM score1_records s
LEFT JOIN person_versions ON s.id = pessoa_id
    AND s.scored_at >= coalesce(valid_from, s.scored_at)
    AND coalesce(s.scored_at < valid_to, true)
WHERE s.id IS NOT NULL
