"""Spark ETL that turns nested JSON restaurant guest checks into flat tables and reports."""

__version__ = "0.1.0"
