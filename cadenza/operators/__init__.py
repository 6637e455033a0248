"""Generic DataFrame operators: skew-safe joins, ranking, audits, table maintenance."""
