"""Batch jobs that turn exports into records, extracts and archive rows."""
