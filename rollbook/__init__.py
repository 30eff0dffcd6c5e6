"""Member analytics and member-table maintenance on PySpark."""

__version__ = "0.1.0"
