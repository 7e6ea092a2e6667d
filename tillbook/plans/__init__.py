"""Batch jobs that combine sources, operators and sinks to write tables and files."""
