"""Structured Streaming jobs that keep the store and its leaderboards up to date."""
