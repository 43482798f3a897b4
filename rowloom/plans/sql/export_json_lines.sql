SELECT notice_id, account_id, n.sent_at AT TIME ZONE 'UTC' AS sent_at, kind, body,
       list_count([notice_id::VARCHAR, account_id::VARCHAR, n.sent_at::VARCHAR, kind, body])
           AS field_count
FROM notices n
