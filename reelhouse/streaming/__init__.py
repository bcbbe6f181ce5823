"""Structured Streaming versions of the bronze load, its audit and daily landing counts."""
