"""Views, visitors and top pages per time window."""
