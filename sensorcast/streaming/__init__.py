"""Structured Streaming jobs over the live feed: landing, windowed tallies and summaries, decisions and sessions."""
