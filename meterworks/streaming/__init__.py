"""Structured Streaming versions of the load jobs, which can stop and resume at any micro-batch."""
