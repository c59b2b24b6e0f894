"""Structured Streaming versions of the ledger aggregates."""
