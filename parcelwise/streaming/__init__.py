"""Structured Streaming jobs. Each stores its checkpoint and output in one folder and resumes from it."""
