"""Ingestion from the open-data API into the bronze layer: requests, responses, landed files and monitoring."""
