"""Structured Streaming drivers of the daily run."""
