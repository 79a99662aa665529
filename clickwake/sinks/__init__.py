"""Sinks for result tables, text archives and external stores."""
