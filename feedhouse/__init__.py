"""Spark jobs that turn paginated JSON feeds into a star-schema warehouse and report on it."""

__version__ = "0.2.0"
