"""Structured Streaming jobs: the windowed report consumer and the event producer."""
