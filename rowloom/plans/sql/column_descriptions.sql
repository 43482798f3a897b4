SELECT unnest(['account_id', 'person_id', 'product', 'opened_at', 'rate', 'defaulted'])
           AS column_name,
       unnest(range(1, 7)) AS ordinal,
       unnest(['INTEGER', 'INTEGER', 'STRING', 'TIMESTAMP', 'FLOAT', 'BOOLEAN']) AS field_type,
       unnest(['REQUIRED', 'NULLABLE', 'NULLABLE', 'NULLABLE', 'NULLABLE', 'NULLABLE'])
           AS field_mode,
       unnest(['Account key', 'Holder, if known', '', 'Opening time (UTC)', 'Yearly interest', ''])
           AS description,
       unnest([count(account_id), count(person_id), count(product), count(opened_at), count(rate),
               count(defaulted)]) AS filled_rows,
       count(*) AS total_rows
FROM accounts
