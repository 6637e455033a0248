"""Add columns that Python computes from whole texts, whatever else a table holds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cadenza.llm import words as W
from cadenza.llm.storage import use_small_batches


def add_columns(table: DataFrame, make: Callable[[], Callable[[pa.Array], list[pa.Array]]], new: str, column: str = "text") -> DataFrame:
    """``table`` with the columns of schema ``new``, made from one text column.

    ``make`` runs once in each task and returns what turns an array of texts
    into the new columns.  All other columns pass through untouched; columns
    that share a name with a new one, in any case, are replaced.
    """
    use_small_batches(table.sparkSession)
    added = StructType.fromDDL(new)
    packed = table.select(F.struct("*").alias("row"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = make()
        for batch in batches:
            rows = batch.column("row")
            texts = pa.RecordBatch.from_arrays([rows, rows.field(column)], names=["row", "text"])
            for part in W.small_slices([texts]):
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns(part.column("text"))], names=["row", *added.names])

    out = packed.mapInArrow(run, StructType([StructField("row", table.schema), *added.fields]))
    taken = {name.lower() for name in added.names}
    kept = [F.col("row").getField(name).alias(name) for name in table.columns if name.lower() not in taken]
    return out.select(*kept, *added.names)
