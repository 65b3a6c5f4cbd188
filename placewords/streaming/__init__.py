"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one directory. Commits are keyed by batch ID, so
restarting from the checkpoint neither loses nor double-counts rows.
"""
