"""Whitening of embeddings: projection on the main components of their covariance, each with variance 1.

Sums and products are taken in parallel over all vectors, centred before they
are multiplied.  Only matrices of the vectors' width reach the driver, which
finds the components; every task then projects its own rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.eigen import leading_vectors
from cadenza.llm.storage import Scratch
from cadenza.llm.vectors import matrix

#: A component with a smaller share of the first one's variance is rounding noise.
LEAST_SHARE = 1e-12


class Whitening(NamedTuple):
    """What a projection needs; no part grows with the number of vectors."""

    n: int
    sums: list[int]  # of each dimension, exact
    components: np.ndarray  # unit vectors as columns
    values: np.ndarray  # the variance along each
    trace: float


def _sums(table: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + matrix(batch.column("x"), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array([n] * width), pa.array(total)], names=["k", "n", "total"])

    each = table.select("x").mapInArrow(add, "k int, n long, total long").groupBy("k").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    found = sorted(each.collect())
    return found[0].n, [int(row.total) for row in found]


def _covariance(table: DataFrame, column: str, centre: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors in ``column``; ``centre`` lies near their mean and is taken off first."""
    width = len(centre)

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))  # the last row has the sums
        for batch in batches:
            off = (batch.column(column).flatten().to_numpy().reshape(-1, width) - centre).astype(float)
            total[:-1] += off.T @ off
            total[-1] += off.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width + 1), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["k", "row"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, row in zip(batch.column("k").to_pylist(), batch.column("row").flatten().to_numpy().reshape(-1, width)):
                total[k] = total.get(k, 0) + row
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([row.tolist() for row in total.values()], pa.list_(pa.float64()))], names=["k", "row"])

    schema = "k int, row array<double>"
    rows = sorted(table.select(column).mapInArrow(multiply, schema).repartition("k").mapInArrow(add, schema).collect())
    out = np.array([row.row for row in rows]) / n
    return out[:-1] - np.outer(out[-1], out[-1])


def fit_whitening(vectors: DataFrame, width: int, components: int = 8) -> Whitening:
    """Learn the main ``components`` from all ``vectors`` (x: array<long> of ``width``)."""
    n, sums = _sums(vectors, width)
    covariance = _covariance(vectors, "x", np.array([round(s / n) for s in sums]), n)
    values, found = leading_vectors(covariance, components)
    real = values > LEAST_SHARE * max(values[0], 1e-300)
    return Whitening(n, sums, found[:, real], values[real], float(np.trace(covariance)))


def project(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vectors`` (vec_id, x) as vec_id, deviation and whitened (an entry for each component).

    deviation is the sum of (n * x - S)**2 over the dimensions, exact, where S
    are the sums of all n vectors.
    """
    n, width = fit.n, len(fit.sums)
    centre = np.array([round(s / n) for s in fit.sums])
    # n * x - S is n * (x - centre) + rest, whose parts are small.
    rest = np.array([n * int(c) - s for c, s in zip(centre, fit.sums)])
    squared_rest = sum(int(r) ** 2 for r in rest)
    shared = vectors.sparkSession.sparkContext.broadcast(fit.components / np.sqrt(fit.values))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = matrix(batch.column("x"), width) - centre
            squares, crossed = (off * off).sum(axis=1).tolist(), (off * rest).sum(axis=1).tolist()
            deviation = [n * n * square + 2 * n * cross + squared_rest for square, cross in zip(squares, crossed)]
            whitened = (off + rest / n) @ shared.value
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                names=["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten all ``vectors`` (vec_id, x: array<long>) by their own main components.

    Returns a row for each vector and component: vec_id, component (from 1, by
    falling variance), n (number of vectors), deviation (see ``project``),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened values is from the
    identity at most, measured on them).

    Repeated rows and NULL vec_ids count as any others.  Rows without a vector
    take no part, nor do those of another length than most have.  Directions
    without variance give no component, so equal vectors give no rows at all.
    """
    scratch = Scratch(vectors.sparkSession)
    known = vectors.where("size(x) > 0")
    widths = known.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).head(1)
    width = widths[0].width if widths else 0
    same = known.where(F.size("x") == width)
    fit = fit_whitening(same, width, components) if width else Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if not len(fit.values):
        done, error = vectors.sparkSession.createDataFrame([], schema), 0.0
    else:
        done = scratch.store(project(same, fit), "whitened")
        error = np.abs(_covariance(done, "whitened", np.zeros(len(fit.values)), fit.n) - np.eye(len(fit.values))).max()
    explained = F.array(*(F.lit(float(value / fit.trace)) for value in fit.values)) if len(fit.values) else F.array().cast("array<double>")
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "k").alias("explained"), F.lit(float(error)).alias("identity_error"))
