"""Structured Streaming jobs over arriving playback event files."""
