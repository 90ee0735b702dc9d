"""Typed table access: declared schemas, reads, writes, keys and constraint checks."""
