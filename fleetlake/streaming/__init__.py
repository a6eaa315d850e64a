"""Structured Streaming jobs for the live event queue and the driver change feed."""
