"""Scans and sinks: files in, files and databases out."""
