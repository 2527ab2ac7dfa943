"""Structured Streaming jobs of the monitor."""
