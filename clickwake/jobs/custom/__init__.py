"""Example jobs that use custom Python code."""
