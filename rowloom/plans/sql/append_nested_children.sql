WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY booked_at, payment_id) AS n,
           booked >= date_trunc('month', max(booked) OVER ()) AS is_new
    FROM (SELECT *, booked_at AT TIME ZONE 'UTC' AS booked FROM payments)
)
SELECT account_id, greatest(n - 2, 0) // 1000 AS chunk_no, count(*) AS child_count,
       arg_min(payment_id, n) AS first_payment_id, arg_max(payment_id, n) AS last_payment_id,
       CASE count_if(is_new) WHEN 0 THEN 'kept' WHEN count(*) THEN 'added'
            ELSE 'extended' END AS outcome
FROM numbered WHERE account_id IS NOT NULL GROUP BY ALL
