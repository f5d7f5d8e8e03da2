"""Generic DataFrame transformations that take column names and do not assume a specific table."""
