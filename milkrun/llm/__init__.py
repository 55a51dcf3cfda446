"""Prepare LLM training data from a crawl: filter, deduplicate, mix and shard."""
