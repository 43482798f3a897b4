-- Every state of a person that differs from the one before it, with its period.
person_versions AS (
    WITH records AS (
        SELECT *, false AS is_change FROM pessoa_records
        UNION ALL BY NAME SELECT *, true AS is_change FROM pessoa_changes_records
    ), states AS (
        SELECT id, changed_at,
               {nome: last(nome IGNORE NULLS) OVER so_far, doc: last(doc IGNORE NULLS) OVER so_far,
                score: last(score IGNORE NULLS) OVER so_far,
                city: last(city IGNORE NULLS) OVER so_far} AS state
        FROM records WHERE id IS NOT NULL
        WINDOW so_far AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, is_change, line_id)
        QUALIFY row_number() OVER (
            PARTITION BY id, changed_at ORDER BY is_change DESC, line_id DESC) = 1
    ), starts AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (
            PARTITION BY id ORDER BY changed_at NULLS FIRST)
    )
    SELECT id AS pessoa_id, row_number() OVER in_time AS version_no, changed_at AS valid_from,
           lead(changed_at) OVER in_time AS valid_to, state.nome AS pessoa_nome,
           state.doc AS pessoa_doc, state.score AS pessoa_score, state.city AS pessoa_city
    FROM starts WINDOW in_time AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
)
