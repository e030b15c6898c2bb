"""Mazorca: a cocoa trade data warehouse on Spark, from spreadsheet ingestion to reporting."""

__version__ = "0.1.0"
