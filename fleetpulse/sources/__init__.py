"""Sources (broker messages, stored tables, log files) and sinks (keyed upserts, CSV)."""
