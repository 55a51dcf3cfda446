"""Structured Streaming jobs that maintain silver tables, alerts, monitors and the fleet mart."""
