"""Incremental refresh of the derived tables and streaming aggregates."""
