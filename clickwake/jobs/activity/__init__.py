"""Cumulative per-user activity metrics and delayed follow-up events."""
