"""Approximate queries that use compact sketches to avoid a full shuffle or scan."""
