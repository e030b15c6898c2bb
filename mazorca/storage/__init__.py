"""Output storage: scratch space, Parquet tables, the catalog and spreadsheet files."""
