"""Execution planning utilities: hot key splitting, join salting and lineage truncation."""
