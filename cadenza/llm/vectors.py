"""Embeddings in fixed point, so that sums and inner products are exact however the work is dealt out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of this size and more would overflow sums; a vector with one counts as damaged.
LARGEST = float(1 << 40)


def fixed_point(embedding: str, scale: int, offset: int = 0) -> Column:
    """floor(scale * entry) + offset for each entry, as array<long>.

    NULL for a NULL or empty vector and for one with an entry that is NULL, not
    a number or, scaled, LARGEST or more in size.
    """
    scaled = F.transform(embedding, lambda entry: entry.cast("double") * scale)
    sound = F.forall(scaled, lambda entry: F.coalesce(F.abs(entry) < LARGEST, F.lit(False)))
    return F.when((F.size(embedding) > 0) & sound, F.transform(scaled, lambda entry: F.floor(entry) + offset))


def fixed_vectors(table: DataFrame, embedding: str, scale: int, offset: int = 0, new: str = "x") -> DataFrame:
    """``table`` with the fixed-point vector in place of ``embedding``, without rows that have none."""
    return table.withColumn(new, fixed_point(embedding, scale, offset)).where(F.col(new).isNotNull()).drop(embedding)


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as int64 rows of ``width``, shorter ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    if (size == width).all():
        return entries.reshape(len(size), width)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = entries
    return out
