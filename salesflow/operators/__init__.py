"""Reusable DataFrame operators that know nothing of the sales schema."""
