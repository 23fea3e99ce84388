"""Command-line interface with one command per job, for use with any scheduler."""
