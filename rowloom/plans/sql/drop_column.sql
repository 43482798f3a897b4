SELECT payment_id AS pay_payment_id, account_id AS pay_account_id,
       paid_at AT TIME ZONE 'UTC' AS pay_paid_at, amount_cents AS pay_amount_cents,
       channel AS pay_channel
FROM payments
