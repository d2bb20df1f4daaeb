"""Structured Streaming loads and running reports over arriving response pages."""
