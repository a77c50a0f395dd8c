"""Sinks for atomically committed tables, client files and scratch storage."""
