"""Readers for tables, files and payloads, and sinks that write results to a shared file system."""
