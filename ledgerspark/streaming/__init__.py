"""Structured Streaming jobs: continuous page landing and streaming rollups."""
