SELECT dossier_id, greatest(n - 2, 0) // 1000 AS chunk_no, person_id, count(n) AS child_count,
       string_agg(amount, ',' ORDER BY n) AS amounts
FROM dossiers
LEFT JOIN (SELECT dossier_id, coalesce(unnest(inquiries).amount_cents::VARCHAR, 'null') AS amount,
                  generate_subscripts(inquiries, 1) AS n
           FROM dossiers) USING (dossier_id)
GROUP BY ALL
