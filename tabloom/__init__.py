"""Load, validate, profile, prepare, model and compare large tables with PySpark."""

__version__ = "0.2.0"
