"""Structured Streaming jobs that keep the zones, reports and alerts current."""
