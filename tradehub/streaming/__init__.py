"""Structured Streaming jobs: document intake and extract replication."""
