"""Warehouse table definitions, star schema transformations and load jobs."""
