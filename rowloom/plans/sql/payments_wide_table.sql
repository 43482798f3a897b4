SELECT payment_id AS payments_payment_id, paid_at AT TIME ZONE 'UTC' AS payments_paid_at,
       amount_cents AS payments_amount_cents, account_id AS accounts_account_id,
       product AS accounts_product, coalesce(name, lender_id::VARCHAR) AS accounts_lender,
       id AS pessoa_id, nome AS pessoa_nome, score AS pessoa_score
FROM payments
JOIN accounts USING (account_id)
JOIN pessoa_records ON id = person_id
LEFT JOIN lenders USING (lender_id)
