SELECT account_id AS acct_account_id, lender_id AS acct_lender_id,
       coalesce(servicer_id, lender_id) AS acct_servicer_id,
       principal_cents AS acct_principal_cents,
       term_months AS acct_term_months,
       CASE WHEN term_months > 0 THEN principal_cents // term_months END AS acct_instalment_cents
FROM accounts
