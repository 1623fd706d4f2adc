"""Readers and writers: lake tables, broker records, result files."""
