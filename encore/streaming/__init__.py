"""Structured Streaming jobs over the event topic."""
