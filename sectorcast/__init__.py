"""A PySpark warehouse, reports and streaming tables for postcode-sector weather forecasts."""
