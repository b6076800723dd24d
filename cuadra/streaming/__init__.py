"""Structured Streaming forms of the loads and monitors."""
