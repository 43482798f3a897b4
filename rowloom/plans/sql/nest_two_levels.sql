WITH held AS (
    SELECT lender_id, account_id, string_agg(notice_id, ',' ORDER BY notice_id) AS notice_ids,
           row_number() OVER (PARTITION BY lender_id ORDER BY account_id) AS n
    FROM accounts LEFT JOIN notices USING (account_id) GROUP BY lender_id, account_id
)
SELECT lender_id, greatest(n - 2, 0) // 1000 AS chunk_no,
       coalesce(if(chunk_no = 0, n, n - 1 - 1000 * chunk_no), 0) AS pos,
       name AS lender_name, account_id, notice_ids
FROM lenders LEFT JOIN held USING (lender_id)
