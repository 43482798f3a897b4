SELECT pessoa_id AS id, row_number() OVER (ORDER BY count(*) DESC, pessoa_id) AS place,
       count(DISTINCT pessoa_line_id) AS pessoa_count,
       count(DISTINCT score1_line_id) AS score1_count,
       count(*) AS pair_count, (sum(count(*)) OVER ())::BIGINT AS total_pairs
FROM pairs GROUP BY pessoa_id QUALIFY place <= 100
