"""Column expressions for spreadsheet text, using only built-in Spark functions (no UDFs)."""
