SELECT a.account_id AS acct_account_id, a.previous_id AS acct_previous_id,
       a.person_id AS acct_person_id, a.principal_cents AS acct_principal_cents,
       p.account_id AS prior_account_id, p.person_id AS prior_person_id,
       p.principal_cents AS prior_principal_cents
FROM accounts a JOIN accounts p ON a.previous_id = p.account_id
