WITH persons AS (
    FROM pessoa_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n
    FROM (SELECT *, CASE WHEN scored_at BETWEEN 0 AND 9999999999 THEN scored_at END AS seconds
          FROM score1_records WHERE score1 IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seconds DESC NULLS LAST, line_id DESC) = 1
)
SELECT id AS pessoa_id, nome AS pessoa_nome, score AS pessoa_score, score1 AS score1_score1,
       model AS score1_model, make_timestamp(seconds * 1000000) AS score1_scored_at,
       coalesce(n, 0) AS score_count
FROM persons LEFT JOIN newest USING (id)
