"""PII detection and redaction using candidate generation and gradient-boosted trees, in built-in Spark functions."""
