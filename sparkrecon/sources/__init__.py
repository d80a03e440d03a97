"""Readers and writers: files, JDBC databases, result sinks."""
