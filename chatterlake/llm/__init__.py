"""Operators that turn raw documents and pages into clean training data for language models."""
