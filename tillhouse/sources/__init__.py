"""Ingest source files as raw rows and parse raw rows into typed records."""
