"""Structured Streaming queries that update tables incrementally as data arrives."""
