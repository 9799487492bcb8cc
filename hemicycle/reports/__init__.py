"""Ranked reports over the gold tables."""
