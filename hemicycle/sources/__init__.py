"""Readers and writers for raw tables, JSON Lines, the landing zone, the warehouse and scratch storage."""
