"""Structured Streaming versions of the warehouse and registry jobs."""
