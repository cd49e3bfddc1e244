"""Structured Streaming jobs that update tables incrementally. Each can be safely stopped and restarted at any point."""
