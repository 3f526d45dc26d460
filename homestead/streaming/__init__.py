"""Incremental versions of the audit, load and correction jobs on Structured Streaming."""
