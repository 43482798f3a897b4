WITH children AS (
    SELECT id, scored_at, score1,
           row_number() OVER (PARTITION BY id ORDER BY scored_at NULLS FIRST, score1 NULLS FIRST)
               AS n
    FROM score1_records
)
SELECT p.id AS pessoa_id, p.nome AS pessoa_nome, greatest(n - 2, 0) // 1000 AS chunk_no,
       coalesce(if(chunk_no = 0, n, n - 1 - 1000 * chunk_no), 0) AS pos,
       scored_at AS score1_scored_at, c.score1 AS score1_score1
FROM pessoa_records p LEFT JOIN children c ON c.id = p.id
WHERE p.id IS NOT NULL
