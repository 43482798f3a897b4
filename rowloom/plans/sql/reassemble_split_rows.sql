SELECT dossier_id, person_id,
       greatest(len(inquiries) - 2, len(debts) - 2, 0) // 1000 + 1 AS chunk_count,
       coalesce(len(inquiries), 0) AS inquiry_count, coalesce(len(debts), 0) AS debt_count,
       list_string_agg([coalesce(i.amount_cents::VARCHAR, 'null') FOR i IN inquiries])
           AS inquiry_amounts,
       list_string_agg([coalesce(d.code, 'null') FOR d IN debts]) AS debt_codes
FROM dossiers
