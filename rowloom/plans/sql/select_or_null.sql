SELECT account_id AS acct_account_id, product AS acct_product,
       opened_at AT TIME ZONE 'UTC' AS acct_opened_at, NULL::TIMESTAMP AS acct_closed_at,
       NULL::BIGINT AS person_id, defaulted AS acct_defaulted
FROM accounts
