"""Shared test utilities: row builders, table generators and comparison helpers."""
