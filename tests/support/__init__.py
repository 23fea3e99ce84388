"""Shared test helpers for building rows, comparing results and generating synthetic tables."""
