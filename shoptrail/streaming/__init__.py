"""Structured Streaming jobs. Each resumes from its directory without data loss or duplicates."""
