SELECT * FROM pessoa_fields
