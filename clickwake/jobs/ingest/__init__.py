"""Jobs that ingest raw click lines and topic messages into typed tables."""
