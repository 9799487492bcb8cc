"""Column expressions for parsing and normalizing source values, using only built-in Spark functions (no UDFs)."""
