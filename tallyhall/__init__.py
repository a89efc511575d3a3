"""Validation, counting, serving and analysis of election votes on Apache Spark."""

__version__ = "0.1.0"
