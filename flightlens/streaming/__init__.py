"""Structured Streaming versions of the questions, kept current from a stream of flights."""
