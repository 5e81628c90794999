"""Scans and sinks: landed raw files, staging, analytics tables and databases."""
