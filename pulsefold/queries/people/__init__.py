"""People, body weights, and per-person views across all sources."""
