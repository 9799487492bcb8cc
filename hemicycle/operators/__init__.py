"""Reusable DataFrame operators, independent of the legislative domain and parameterized by column names."""
