"""Data warehouse ETL and analytics for a multi-account marketplace seller, built on Apache Spark."""

__version__ = "0.1.0"
