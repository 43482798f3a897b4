"""Predefined queries over the credit register. Each takes ``(spark, data_dir)``."""
