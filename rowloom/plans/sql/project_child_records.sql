SELECT dossier_id, coalesce(n, 0) AS pos, inquiry.amount_cents AS amount_cents,
       NULL::VARCHAR AS channel, inquiry.reason AS reason
FROM dossiers
LEFT JOIN (SELECT dossier_id, unnest(inquiries) AS inquiry, generate_subscripts(inquiries, 1) AS n
           FROM dossiers) USING (dossier_id)
