"""Quality checks on inputs and stored tables, reporting what loads default, skip or don't catch."""
