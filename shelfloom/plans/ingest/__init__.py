"""Ingestion of CSV deliveries into typed tables."""
