"""Turn an operational sales database into a star-schema warehouse with PySpark."""

__version__ = "0.1.0"
