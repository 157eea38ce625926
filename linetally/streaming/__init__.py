"""Structured Streaming jobs. All resume from a checkpoint and count each record exactly once."""
