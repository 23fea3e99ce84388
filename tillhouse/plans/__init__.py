"""Batch jobs that maintain the silver and gold tables."""
