"""A PySpark retail data lake that turns raw feeds into clean tables, a star schema and reports."""

__version__ = "0.2.0"
