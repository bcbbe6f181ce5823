"""Column expressions: parsers of the feed's text fields and aggregates with the catalogue's rounding rules."""
