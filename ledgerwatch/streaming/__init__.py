"""Structured Streaming jobs. Each stores its checkpoint in the lake and resumes from it."""
