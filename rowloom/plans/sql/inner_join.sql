SELECT payment_id AS payments_payment_id, p.account_id AS payments_account_id,
       amount_cents AS payments_amount_cents, notice_id AS notices_notice_id,
       n.account_id AS notices_account_id, kind AS notices_kind
FROM payments p JOIN notices n ON p.account_id = n.account_id
