"""Feed ingestion: input tables, API requests, landed files and response decoding."""
