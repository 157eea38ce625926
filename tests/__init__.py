"""Tests for the linetally library."""
