SELECT application_id, p.long_value AS person, a.double_value AS amount,
       b.boolean_value AS approved,
       s.timestamp_value AS submitted, purpose,
       nullif(concat_ws(',', CASE WHEN p.text IS NOT NULL AND p.long_value IS NULL
                                  THEN 'person' END,
                             CASE WHEN a.text IS NOT NULL AND a.double_value IS NULL
                                  THEN 'amount' END,
                             CASE WHEN b.text IS NOT NULL AND b.boolean_value IS NULL
                                  THEN 'approved' END,
                             CASE WHEN s.text IS NOT NULL AND s.timestamp_value IS NULL
                                  THEN 'submitted' END),
              '') AS invalid_columns
FROM applications given
LEFT JOIN readings p ON p.text = given.person
LEFT JOIN readings a ON a.text = given.amount
LEFT JOIN readings b ON b.text = given.approved
LEFT JOIN readings s ON s.text = given.submitted
