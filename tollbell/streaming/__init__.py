"""Structured Streaming tables that stay correct regardless of batching, late data or restarts."""
