"""Data quality checks and repairs for loan exports."""
