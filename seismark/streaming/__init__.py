"""Structured Streaming jobs that can stop at any point and resume from their checkpoint."""
