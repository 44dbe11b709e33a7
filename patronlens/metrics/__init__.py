"""Canonical business metric definitions and the dashboard export."""
