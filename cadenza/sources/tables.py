"""Readers for stored catalogue tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.specs import CATALOG

CATALOG_TABLES = ("track", "album", "artist", "genre", "media_type", "playlist_track", "playlist")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(root, name))


def read_catalog(spark: SparkSession, root: str,
                 names: tuple[str, ...] = CATALOG_TABLES) -> dict[str, DataFrame]:
    """Read the catalogue tables under ``root`` as a name -> DataFrame mapping."""
    return {name: read_table(spark, root, name) for name in names}


def conform_catalog(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Select each table's declared columns in declared order and types."""
    out = {}
    for name, df in tables.items():
        spec = CATALOG.get(name)
        if spec is None:
            out[name] = df
            continue
        out[name] = df.select(*[df[c.name].cast(c.spark_type).alias(c.name) for c in spec.columns])
    return out
