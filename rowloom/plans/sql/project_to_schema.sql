SELECT dossier_id, NULL::TIMESTAMP AS closed_at, greatest(n - 2, 0) // 1000 AS chunk_no,
       coalesce(if(chunk_no = 0, n, n - 1 - 1000 * chunk_no), 0) AS pos,
       debt.code AS code, NULL::VARCHAR AS creditor
FROM dossiers
LEFT JOIN (SELECT dossier_id, unnest(debts) AS debt, generate_subscripts(debts, 1) AS n
           FROM dossiers)
USING (dossier_id)
