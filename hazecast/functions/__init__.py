"""Column expressions for air-quality indices, UTC timestamps, numeric operations and deterministic sampling."""
