SELECT l.line_id AS left_line_id, r.line_id AS right_line_id, l.id AS pessoa_id,
       coalesce(r.nome, l.nome) AS pessoa_nome, coalesce(r.doc, l.doc) AS pessoa_doc,
       coalesce(r.score, l.score) AS pessoa_score, coalesce(r.city, l.city) AS pessoa_city,
       coalesce(ro.long_value, l.occupation) AS pessoa_occupation,
       coalesce(r.changed_at, lc.long_value) AS pessoa_changed_at
FROM pessoa_records l
JOIN pessoa_changes_records r ON l.id = r.id
LEFT JOIN pessoa_changes_fields ro ON ro.line_id = r.line_id AND ro.field = 'occupation'
LEFT JOIN pessoa_fields lc ON lc.line_id = l.line_id AND lc.field = 'changed_at'
