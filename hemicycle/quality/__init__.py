"""Data quality checks: load validation, profiling, referential integrity, and audits of what cleaning drops or changes."""
