"""Build, validate and query a star-schema warehouse of tennis results with PySpark."""

__version__ = "0.1.0"
