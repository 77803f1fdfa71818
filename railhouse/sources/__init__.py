"""Data sources and sinks: message logs, zones and their underlying files."""
