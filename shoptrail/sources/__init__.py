"""Data sources and sinks: tables, event files, topics and replayed feeds."""
