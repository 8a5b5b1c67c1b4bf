"""Click popularity and movie recommendations on PySpark."""

__version__ = "0.1.0"
