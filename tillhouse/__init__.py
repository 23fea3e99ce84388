"""A retail lakehouse on Spark: validated tables from POS, e-commerce, CRM and inventory feeds."""

__version__ = "0.1.0"
