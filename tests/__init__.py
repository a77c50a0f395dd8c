"""Tests for the library. All names, addresses, keys and texts in them are synthetic."""
