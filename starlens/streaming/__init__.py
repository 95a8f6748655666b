"""Structured Streaming jobs over the review feed and saved pages."""
