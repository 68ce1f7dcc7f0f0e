"""Structured Streaming jobs that restart without data loss or duplicates."""
