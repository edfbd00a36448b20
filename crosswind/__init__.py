"""Street-level traffic and weather analytics on PySpark."""

__version__ = "0.1.0"
