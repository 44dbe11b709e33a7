"""Data models: staged records, per-customer aggregates, marts, feature tables and history."""
