"""Declared-schema readers for every input table."""
