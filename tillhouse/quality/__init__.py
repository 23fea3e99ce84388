"""Data quality checks, the publication gate and load audits."""
