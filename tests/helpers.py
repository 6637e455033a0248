"""Shared helpers: small typed tables and DuckDB comparisons."""
import datetime
import decimal
import os

import duckdb

from cadenza.specs import CATALOG

TABLES = ("artist", "album", "genre", "media_type", "playlist", "playlist_track", "track",
          "track_staging", "delivery_lines", "partner_lines")


def catalog_frames(spark, rows_by_table):
    """Typed DataFrames of the catalogue tables from Python rows."""
    return {name: spark.createDataFrame(rows, CATALOG[name].schema)
            for name, rows in rows_by_table.items()}


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql):
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
