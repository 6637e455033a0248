"""Column-level functions: text rendering, delimited-field parsing and value checks."""
