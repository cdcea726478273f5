"""Data I/O: declared schemas, published tables, databases and CSV files."""
