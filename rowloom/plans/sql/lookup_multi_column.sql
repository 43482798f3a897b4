SELECT account_id, person_id, coalesce(lender.name, a.lender_id::VARCHAR) AS lender_id,
       coalesce(servicer.name, a.servicer_id::VARCHAR) AS servicer_id, product
FROM accounts a
LEFT JOIN lenders lender ON lender.lender_id = a.lender_id
LEFT JOIN lenders servicer ON servicer.lender_id = a.servicer_id
