"""Token files: one row of token ids for each document, in ascending order of id.

The files are Parquet.  Token ids are a list column under dictionary encoding,
which packs them into as many bits as the vocabulary needs.  Ids and positions
are delta encoded.  Row groups are kept small and pages have an index, so a
reader may take the positions without any token, or the tokens of a few
documents, and touch little else.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm import words as W
from cadenza.llm.storage import use_small_batches
from cadenza.llm.tokens import shared_encoder

ROW = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"


def file_options(row_group_mb: int = 32, page_kb: int = 256) -> dict[str, str]:
    """Parquet settings of token files; any Parquet reader understands the result."""
    return {
        "compression": "zstd", "parquet.writer.version": "v2",
        "parquet.block.size": str(row_group_mb << 20), "parquet.page.size": str(page_kb << 10),
        "parquet.enable.dictionary": "true", **{f"parquet.enable.dictionary#{name}": "false" for name in ("doc_id", "start_in_part", "n_tokens")},
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, **layout: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids below ``path``.

    Each document ends with the end token; NULL and empty texts have only
    that.  Rows are in ascending order of doc_id over all files, NULL ids
    first and repeated ids by text.  An empty table gives files without rows.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in W.small_slices(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            n = np.array([len(x) for x in ids], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(n), part, np.int32)), batch.column("doc_id"),
                pa.array(start + np.cumsum(n) - n), pa.array(n), W.lists(ids, pa.int32()),
            ], names=["part", "doc_id", "start_in_part", "n_tokens", "ids"])
            start += int(n.sum())

    use_small_batches(docs.sparkSession)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, ROW).write.options(**file_options(**layout)).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids of each document below ``path``."""
    files = spark.read.schema(ROW).parquet(path)
    # One row for each file, small enough for one window and a broadcast.
    before = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return files.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
