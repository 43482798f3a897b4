SELECT payment_id, account_id, paid_at AT TIME ZONE 'UTC' AS paid_at, amount_cents, channel,
       missing = '' AS accepted, nullif(missing, '') AS missing_columns
FROM (SELECT *, concat_ws(',', CASE WHEN payment_id IS NULL THEN 'payment_id' END,
                               CASE WHEN account_id IS NULL THEN 'account_id' END,
                               CASE WHEN paid_at IS NULL THEN 'paid_at' END,
                               CASE WHEN amount_cents IS NULL THEN 'amount_cents' END) AS missing
      FROM payments)
