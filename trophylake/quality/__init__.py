"""Data quality checks for console exports: file structure, values, keys, referential integrity and timeliness."""
