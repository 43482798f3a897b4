SELECT account_id, product, count(notice_id) AS notice_count,
       string_agg(notice_id, ',' ORDER BY sent_at NULLS FIRST, notice_id) AS notice_ids,
       list(kind ORDER BY sent_at NULLS FIRST, notice_id)[-1] AS last_kind
FROM accounts LEFT JOIN notices USING (account_id) GROUP BY account_id, product
