"""Transform messy JSON Lines exports into wide, nested and schema-validated tables with PySpark."""
