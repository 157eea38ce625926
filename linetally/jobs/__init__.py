"""Batch jobs that keep tables up to date. Each is safe to rerun after a failure."""
