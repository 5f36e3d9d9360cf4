"""Durable storage: shared scratch space, commit logs and versioned tables."""
