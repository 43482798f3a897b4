"""Batch jobs that build and maintain target tables."""
