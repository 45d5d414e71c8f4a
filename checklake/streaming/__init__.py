"""Structured Streaming jobs that load the lake and keep live tables up to date."""
