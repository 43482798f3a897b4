WITH checked AS (
    SELECT application_id, nullif(concat_ws(',',
               CASE WHEN p.long_value IS NULL
                    THEN if(p.text IS NULL, 'person:missing', 'person:invalid') END,
               CASE WHEN a.text IS NOT NULL AND a.double_value IS NULL THEN 'amount:invalid' END,
               CASE WHEN b.text IS NOT NULL AND b.boolean_value IS NULL THEN 'approved:invalid' END,
               CASE WHEN s.timestamp_value IS NULL
                    THEN if(s.text IS NULL, 'submitted:missing', 'submitted:invalid') END), '')
                        AS reasons,
           CASE WHEN reasons IS NULL THEN {
               'person': p.long_value, 'amount': a.double_value, 'approved': b.boolean_value,
               'submitted': s.timestamp_value, 'purpose': purpose} END AS loaded
    FROM applications given
    LEFT JOIN readings p ON p.text = given.person
    LEFT JOIN readings a ON a.text = given.amount
    LEFT JOIN readings b ON b.text = given.approved
    LEFT JOIN readings s ON s.text = given.submitted
)
SELECT application_id, if(reasons IS NULL, 'target', 'quarantine') AS destination, reasons, loaded.*
FROM checked
