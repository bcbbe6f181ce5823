"""Reusable DataFrame operators: keys and ids, joins, running aggregates, medians, sketches, profiles and constraint checks."""
