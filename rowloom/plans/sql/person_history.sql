SELECT * FROM person_versions
