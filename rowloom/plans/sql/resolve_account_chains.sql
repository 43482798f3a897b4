WITH RECURSIVE resolved AS (
    SELECT account_id, account_id AS root_id, 0::BIGINT AS depth,
           if(previous_id IS NULL, 'origin', 'dangling') AS chain_end, opened_at AS root_opened_at
    FROM accounts a WHERE NOT EXISTS (FROM accounts p WHERE p.account_id = a.previous_id)
    UNION ALL
    SELECT a.account_id, root_id, depth + 1, chain_end, root_opened_at
    FROM accounts a JOIN resolved r ON a.previous_id = r.account_id
)
SELECT account_id, root_id, depth, coalesce(chain_end, 'loop') AS chain_end,
       root_opened_at AT TIME ZONE 'UTC' AS root_opened_at
FROM accounts LEFT JOIN resolved USING (account_id)
