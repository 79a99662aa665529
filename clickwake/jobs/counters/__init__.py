"""Sum, minimum and maximum aggregates for inventory counters."""
