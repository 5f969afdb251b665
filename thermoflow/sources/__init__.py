"""Sources and sinks: landed tables, JSON logs, ingest of requests, idempotent writers."""
