"""Sinks that overwrite, append to or upsert into file-based and database tables."""
