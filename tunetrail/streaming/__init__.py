"""Structured Streaming jobs over the play log and history pages."""
