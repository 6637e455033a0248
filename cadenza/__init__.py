"""cadenza: a music-catalogue ELT engine on Spark.

The package loads delivered catalogue files into typed tables, audits keys,
maintains and merges tables, flattens the normalised model into one wide
table, answers the catalogue questions and exports the answers as text.
Everything runs as Spark DataFrame jobs; see README.md for the map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
