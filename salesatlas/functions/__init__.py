"""Column expressions and small helpers: number grammar, places, UTC dates, fingerprints."""
