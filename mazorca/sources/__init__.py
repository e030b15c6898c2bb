"""Readers that load source files or their landing tables into DataFrames."""
