"""Structured Streaming jobs. All keep late rows and resume from their checkpoints without data loss or duplicates."""
