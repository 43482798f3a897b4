SELECT account_id, coalesce(name, a.lender_id::VARCHAR) AS lender_id, principal_cents
FROM accounts a LEFT JOIN lenders USING (lender_id)
