WITH elements AS (
    SELECT dossier_id, unnest(range(greatest(len(inquiries), len(debts)))) AS n,
           unnest([coalesce(i.amount_cents::VARCHAR, 'null') FOR i IN inquiries]) AS amount,
           unnest([coalesce(d.code, 'null') FOR d IN debts]) AS code
    FROM dossiers
)
SELECT dossier_id, greatest(n - 1, 0) // 1000 AS chunk_no, person_id,
       nullif(count(amount), 0) AS inquiry_count, nullif(count(code), 0) AS debt_count,
       string_agg(amount, ',' ORDER BY n) AS inquiry_amounts,
       string_agg(code, ',' ORDER BY n) AS debt_codes
FROM dossiers LEFT JOIN elements USING (dossier_id) GROUP BY ALL
