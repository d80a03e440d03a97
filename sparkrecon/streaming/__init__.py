"""Structured Streaming versions of the contact load and its running checks."""
