"""Readers and writers for Raw files, Bronze snapshots, catalog tables and databases."""
