"""Structured Streaming jobs over the play log."""
