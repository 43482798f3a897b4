SELECT notice_id, account_id, sent_at AT TIME ZONE 'UTC' AS sent_at, kind
FROM notices WHERE account_id IS NOT NULL
