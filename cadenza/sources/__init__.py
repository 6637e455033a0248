"""Sources: stored tables, delivered file lines and file listings."""
