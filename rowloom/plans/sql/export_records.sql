-- The records of one export. A line is cut into pieces: whole objects (up to eight deep), scalars,
-- brackets and commas. Pieces count until the first one that is invalid or out of place.
${export}_pieces AS (
    WITH cut AS (
        SELECT line_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT line_id, regexp_extract_all(line,
                  repeat('\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|', 8) || '\{\}' || repeat(')*\}', 8)
                  || '|"(?:[^"\\]|\\.)*"|-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?|true|false|null|[^ \t]'
              ) AS pieces FROM ${export})
    ), placed AS (
        SELECT *, lag(piece) OVER earlier AS previous,
               coalesce(sum((piece = '[')::INT - (piece = ']')::INT) OVER earlier, 0) AS depth
        FROM cut
        WINDOW earlier AS (
            PARTITION BY line_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), checked AS (
        SELECT *, CASE piece
            WHEN ',' THEN depth > 0 AND previous NOT IN ('[', ',')
            WHEN ']' THEN depth > 0 AND previous != ','
            ELSE (depth = 0 OR previous IN ('[', ',')) AND (piece = '[' OR json_valid(piece)
                AND NOT regexp_matches(regexp_replace(piece, '"(?:[^"\\]|\\.)*"', '0', 'g'),
                                       '(?i)nan|inf|,\s*[\]}]'))
            END AS sound
        FROM placed
    )
    SELECT *, bool_and(sound) OVER (PARTITION BY line_id ORDER BY place) AS counts FROM checked
),
${export}_members AS (
    SELECT line_id, place, member.key AS field, member.type AS token, member.value ->> '$$' AS text
    FROM (SELECT line_id, place, if(counts AND piece LIKE '{%', piece, '{}') AS object
          FROM ${export}_pieces), json_each(object) AS member
    QUALIFY row_number() OVER (PARTITION BY line_id, place, member.key ORDER BY member.id DESC) = 1
),
${export}_fields AS (
    SELECT line_id, field,
           CASE WHEN token = 'VARCHAR' THEN 'string' WHEN token = 'BOOLEAN' THEN 'boolean'
                WHEN token != 'DOUBLE' AND try_cast(text AS BIGINT) IS NOT NULL THEN 'long'
                ELSE 'double' END AS value_type,
           CASE value_type WHEN 'long' THEN text::BIGINT END AS long_value,
           CASE value_type WHEN 'double' THEN text::DOUBLE END AS double_value,
           CASE value_type WHEN 'string' THEN text END AS string_value,
           CASE value_type WHEN 'boolean' THEN text = 'true' END AS boolean_value
    FROM ${export}_members
    WHERE token NOT IN ('NULL', 'OBJECT', 'ARRAY')
    QUALIFY row_number() OVER (PARTITION BY line_id, field ORDER BY place DESC) = 1
),
${export}_records AS (
    SELECT * EXCLUDE (whole, objects, has_id), coalesce(objects, 0) AS object_count,
           CASE WHEN whole IS NULL THEN 'blank' WHEN whole THEN 'valid'
                WHEN objects > 0 THEN 'salvaged' ELSE 'broken' END AS status,
           CASE WHEN id IS NOT NULL THEN 'ok' WHEN has_id THEN 'bad'
                ELSE 'missing' END AS key_status
    FROM ${export}
    LEFT JOIN (SELECT line_id, count(*) FILTER (counts AND piece LIKE '{%') AS objects,
                      bool_and(sound) AND count_if(piece = '[') = count_if(piece = ']') AS whole
               FROM ${export}_pieces GROUP BY line_id) USING (line_id)
    LEFT JOIN (SELECT line_id, bool_or(field = 'id') AS has_id, ${columns}
               FROM ${export}_fields GROUP BY line_id) USING (line_id)
)
