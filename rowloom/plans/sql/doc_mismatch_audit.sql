WITH classed AS (
    SELECT pessoa_id,
           nullif(ltrim(regexp_replace(pessoa_doc, '[^0-9]', '', 'g'), '0'), '') AS own,
           nullif(ltrim(regexp_replace(score1_doc, '[^0-9]', '', 'g'), '0'), '') AS outside,
           CASE WHEN own IS NULL OR outside IS NULL THEN 'unknown'
                WHEN pessoa_doc = score1_doc THEN 'same'
                WHEN own = outside THEN 'reformatted' ELSE 'different' END AS class
    FROM pairs
)
SELECT pessoa_id, count(*) FILTER (class = 'unknown') AS unknown_pairs,
       count(*) FILTER (class = 'same') AS same_pairs,
       count(*) FILTER (class = 'reformatted') AS reformatted_pairs,
       count(*) FILTER (class = 'different') AS different_pairs
FROM classed GROUP BY pessoa_id
