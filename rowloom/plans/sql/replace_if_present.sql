SELECT notice_id AS note_notice_id, account_id AS note_account_id,
       sent_at AT TIME ZONE 'UTC' AS note_sent_at, kind AS note_kind,
       CASE WHEN body IS NOT NULL THEN '[withheld]' END AS note_body
FROM notices
