"""The event history table, the data marts derived from it, and their SQL interface."""
