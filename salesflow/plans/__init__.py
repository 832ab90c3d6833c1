"""Retail-specific transformations, queries and reports."""
