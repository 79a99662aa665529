"""Row-level click transformations: filtering, derived columns, routing and partitioning."""
