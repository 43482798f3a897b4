SELECT dossier_id, pos, person_id, inquiry.asked_at AT TIME ZONE 'UTC' AS asked_at,
       inquiry.reason AS reason, inquiry.amount_cents AS amount_cents
FROM (SELECT dossier_id, person_id, unnest(inquiries) AS inquiry,
             generate_subscripts(inquiries, 1) AS pos
      FROM dossiers)
