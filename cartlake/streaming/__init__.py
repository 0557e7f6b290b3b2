"""Incremental and Structured Streaming maintenance of the silver tables."""
