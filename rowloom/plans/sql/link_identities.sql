WITH RECURSIVE documents AS (
    SELECT DISTINCT id, nullif(ltrim(regexp_replace(doc, '[^0-9]', '', 'g'), '0'), '') AS core
    FROM (SELECT id, doc FROM pessoa_records UNION ALL SELECT id, doc FROM score1_records)
    WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id AS source, b.id AS destination
    FROM documents a JOIN documents b ON a.core = b.core AND a.id != b.id
), reached(id, origin) AS (
    SELECT id, id FROM documents
    UNION
    SELECT destination, origin FROM reached JOIN links ON source = id WHERE origin < destination
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id
