WITH counts AS (
    SELECT batch_no, field, value_type, count(*) AS n
    FROM pessoa_fields JOIN pessoa USING (line_id) GROUP BY ALL
), carried AS (
    SELECT (SELECT min(batch_no) FROM pessoa WHERE batch_no > counts.batch_no) AS batch_no,
           field, value_type, n
    FROM counts
)
SELECT batch_no, field, value_type, coalesce(counts.n, 0) AS record_count,
       coalesce(carried.n, 0) AS previous_count,
       CASE WHEN previous_count = 0 THEN 'new' WHEN record_count = 0 THEN 'gone'
            ELSE 'kept' END AS drift
FROM counts FULL JOIN carried USING (batch_no, field, value_type)
WHERE batch_no IS NOT NULL
