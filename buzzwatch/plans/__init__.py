"""Batch plans: the monitor over a whole table, backfills, merges and reports."""
