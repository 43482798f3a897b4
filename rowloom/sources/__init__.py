"""Data sources and sinks: exports, target tables and scratch storage."""
