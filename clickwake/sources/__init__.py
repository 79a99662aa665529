"""Data sources: feed tables, delimited text lines and message topics."""
