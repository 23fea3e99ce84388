"""Orchestration of the daily run, with retries, logging and alerting."""
