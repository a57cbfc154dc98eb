"""Sources and sinks: token-aware scans, line-aligned and binary record ingest,
prediction files and stored results."""
