"""Schemas and readers for input tables, usage files and raw API response pages."""
