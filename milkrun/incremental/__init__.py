"""Incremental loads that update stored tables and marts without a full rebuild."""
