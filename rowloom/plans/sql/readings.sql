-- Every text of the applications and dossiers, with its exact value in each type if it has one.
readings AS (
    WITH texts AS (
        SELECT DISTINCT text, trim(text, ' ') AS t, regexp_extract(t,
            '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['day', 'time', 'sign', 'hours', 'minutes']) AS iso
        FROM (SELECT unnest([person, amount, approved, submitted]) AS text FROM applications
              UNION ALL SELECT home.since FROM dossiers
              UNION ALL SELECT unnest(past_scores) FROM dossiers
              UNION ALL SELECT unnest(flatten([[d.amount, d.settled] FOR d IN debts]))
                        FROM dossiers)
    )
    SELECT text,
           CASE WHEN regexp_full_match(t, '-?\d+(\.0+)?')
                THEN try_cast(split_part(t, '.', 1) AS BIGINT) END AS long_value,
           CASE WHEN regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?')
                AND isfinite(try_cast(t AS DOUBLE))
                THEN try_cast(t AS DOUBLE) END AS double_value,
           CASE lower(t) WHEN 'true' THEN true WHEN 'false' THEN false END AS boolean_value,
           CASE WHEN regexp_full_match(t, '\d{1,10}(\.\d{1,6})?')
                THEN make_timestamp(
                    (try_cast(t AS DECIMAL(16, 6))::DECIMAL(30, 6) * 1000000)::BIGINT)
                WHEN iso.day >= '0001' AND zone_minutes <= 18 * 60
                THEN try_cast(iso.day || ' ' || iso.time AS TIMESTAMP)
                     - to_minutes(if(iso.sign = '-', -zone_minutes, zone_minutes))
                END AS timestamp_value
    FROM (SELECT *, coalesce(try_cast(iso.hours AS INT) * 60 + try_cast(iso.minutes AS INT), 0)
                    AS zone_minutes
          FROM texts)
)
