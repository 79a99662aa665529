"""Column expressions for timestamps, text and URLs, and Python row processing on executors."""
