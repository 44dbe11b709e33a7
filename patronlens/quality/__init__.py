"""Data quality: declared column checks, custom checks and reports on the raw tables."""
