SELECT account_id, person_id, product, NULL::TIMESTAMP AS closed_at FROM accounts
