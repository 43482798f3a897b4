SELECT account_id, count(payment_id) AS left_count, count(notice_id) AS right_count,
       sum(amount_cents)::BIGINT AS left_cents, max(payment_id) AS last_payment_id,
       string_agg(notice_id, ',' ORDER BY notice_id) AS notice_ids
FROM (FROM payments UNION ALL BY NAME FROM notices)
WHERE account_id IS NOT NULL GROUP BY account_id
