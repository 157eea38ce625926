"""Utilities for parallelism, including skew-resistant joins, rankings and graph algorithms."""
