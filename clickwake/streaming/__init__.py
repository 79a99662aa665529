"""Running, draining, replaying and monitoring streams, and their order-dependent operators."""
