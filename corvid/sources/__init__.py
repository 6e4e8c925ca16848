"""Typed scans of the landed tables and file sinks."""
