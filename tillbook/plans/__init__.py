"""Batch jobs that modify a warehouse: full refreshes, corrections and restatements."""
