"""Shared test utilities: a pure-Python reference model, synthetic tables and assertion helpers."""
