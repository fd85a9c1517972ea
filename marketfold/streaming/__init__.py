"""Incremental processing of the nightly feed with Structured Streaming."""
