"""Validate storm damage reports, join them to map layers and aggregate them by area, using plain PySpark."""

__version__ = "0.1.0"
