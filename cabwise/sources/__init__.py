"""Typed table reads, text loaders and table sinks."""
