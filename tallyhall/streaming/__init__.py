"""Structured Streaming jobs. Each checkpoints its progress and resumes from there on restart."""
