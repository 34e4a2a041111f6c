"""Readers, parsers and writers of the flight data and of the result tables."""
