SELECT COLUMNS('(.*)') AS 'acct_\1'
FROM (SELECT * REPLACE (opened_at AT TIME ZONE 'UTC' AS opened_at) FROM accounts)
