"""Readers of the input tables and the raw feed, and writers of the result tables."""
