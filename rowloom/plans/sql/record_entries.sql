SELECT account_id, 'acct_' || name AS entry_name,
       long_value, double_value, string_value, boolean_value, timestamp_value
FROM (
    SELECT record AS account_id, name, long_value
    FROM (UNPIVOT (SELECT account_id AS record, * FROM accounts)
          ON account_id, person_id, guarantor_id, lender_id, servicer_id, previous_id,
             principal_cents, term_months
          INTO NAME name VALUE long_value)
    UNION ALL BY NAME SELECT account_id, 'rate' AS name, rate AS double_value
    FROM accounts WHERE rate IS NOT NULL
    UNION ALL BY NAME SELECT account_id, 'product' AS name, product AS string_value
    FROM accounts WHERE product IS NOT NULL
    UNION ALL BY NAME SELECT account_id, 'defaulted' AS name, defaulted AS boolean_value
    FROM accounts WHERE defaulted IS NOT NULL
    UNION ALL BY NAME
    SELECT account_id, 'opened_at' AS name, opened_at AT TIME ZONE 'UTC' AS timestamp_value
    FROM accounts WHERE opened_at IS NOT NULL
)
