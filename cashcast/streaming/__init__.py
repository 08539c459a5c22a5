"""Structured Streaming jobs over ledger extract files."""
