WITH children AS (
    SELECT account_id, payment_id, amount_cents,
           row_number() OVER (PARTITION BY account_id ORDER BY payment_id) AS n FROM payments
    UNION ALL BY NAME
    SELECT account_id, notice_id,
           row_number() OVER (PARTITION BY account_id ORDER BY notice_id) AS n FROM notices
)
SELECT account_id, coalesce(n - 1, 0) // 1000 AS chunk_no, person_id,
       nullif(count(payment_id), 0) AS payment_count, min(payment_id) AS first_payment_id,
       max(payment_id) AS last_payment_id, sum(amount_cents)::BIGINT AS paid_cents,
       nullif(count(notice_id), 0) AS notice_count
FROM accounts LEFT JOIN children USING (account_id) GROUP BY ALL
