"""Structured Streaming jobs that incrementally update tables as photos, scores and training logs arrive."""
