"""Declared schemas, extract loading, and writers for tables and CSV exports."""
