WITH debt AS (
    SELECT dossier_id, unnest(debts) AS d, generate_subscripts(debts, 1) AS pos FROM dossiers
), leaves(dossier_id, leaf, pos, text, declared, required) AS (
    SELECT dossier_id, 'home.street', 0, home.street, 'string', false
    FROM dossiers WHERE home IS NOT NULL
    UNION ALL
    SELECT dossier_id, 'home.since', 0, home.since, 'timestamp', false
    FROM dossiers WHERE home IS NOT NULL
    UNION ALL
    SELECT dossier_id, 'past_scores', generate_subscripts(past_scores, 1), unnest(past_scores),
           'long', true
    FROM dossiers
    UNION ALL SELECT dossier_id, 'debts.code', pos, d.code, 'string', true FROM debt
    UNION ALL SELECT dossier_id, 'debts.amount', pos, d.amount, 'double', false FROM debt
    UNION ALL SELECT dossier_id, 'debts.settled', pos, d.settled, 'boolean', false FROM debt
), typed AS (
    SELECT dossier_id, leaf, pos, text, required,
           CASE declared WHEN 'long' THEN long_value END AS long_value,
           CASE declared WHEN 'double' THEN double_value END AS double_value,
           CASE declared WHEN 'string' THEN text END AS string_value,
           CASE declared WHEN 'boolean' THEN boolean_value END AS boolean_value,
           CASE declared WHEN 'timestamp' THEN timestamp_value END AS timestamp_value
    FROM leaves LEFT JOIN readings USING (text)
)
SELECT dossier_id, leaf, pos,
       CASE WHEN text IS NULL THEN if(required, 'missing', 'null')
            WHEN long_value IS NULL AND double_value IS NULL AND string_value IS NULL
                 AND boolean_value IS NULL AND timestamp_value IS NULL THEN 'invalid'
            ELSE 'ok' END AS status,
       long_value, double_value, string_value, boolean_value, timestamp_value
FROM typed
