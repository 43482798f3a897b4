SELECT (SELECT count(account_id) FROM payments) AS left_rows,
       (SELECT count(account_id) FROM notices) AS right_rows,
       count(*) AS pair_estimate, count(DISTINCT account_id) AS shared_key_estimate
FROM payments JOIN notices USING (account_id)
