"""Readers of the landed API responses, each with a declared schema."""
