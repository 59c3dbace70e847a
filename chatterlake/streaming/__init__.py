"""Incremental loading with Structured Streaming, and reports kept up to date as runs land."""
