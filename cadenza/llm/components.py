"""Connected components of an edge table, by hooking and pointer jumping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.storage import Scratch

#: So many edges, 4 MB, are followed within one task; a larger graph first shrinks in rounds.
FEW_EDGES = 1 << 18


def _follow_few(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point each end of the edges to the smallest id it reaches."""
    a, b = np.concatenate([np.array([batch.column("a").to_numpy(), batch.column("b").to_numpy()]) for batch in batches], axis=1)
    ids, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, to = ends[:len(a)], ends[len(a):], np.arange(len(ids))
    while len(a):
        np.minimum.at(to, np.maximum(a, b), np.minimum(a, b))
        while (to[to] != to).any():
            to = to[to]
        apart = to[a] != to[b]
        a, b = to[a[apart]], to[b[apart]]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[to])], names=["id", "to"])


def connected_components(edges: DataFrame, few: int = FEW_EDGES) -> DataFrame:
    """Label the ends of ``edges`` (a long, b long) with the smallest id they reach.

    Returns (id, root) for each id that occurs in an edge between two different
    ids.  In each round every id points to its smallest neighbour, two jumps
    shorten the paths, and the edges are redrawn between what their ends point
    to.  Edges within one id go, so the graph shrinks until at most ``few`` are left.
    Every step is an aggregation with map-side combining or a join against one
    row per id, so an id with very many neighbours burdens no single task.
    """
    scratch = Scratch(edges.sparkSession)

    def redraw(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def follow(table: DataFrame, column: str, points: DataFrame) -> DataFrame:
        moved = table.join(points.withColumnRenamed("id", column), column, "left")
        return moved.withColumn(column, F.coalesce("to", column)).drop("to")

    edges = scratch.store(redraw(edges), "edges")
    labels = None
    while (left := edges.count()) > few:
        points = edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("to"))
        for _ in range(2):
            onward = points.select(F.col("id").alias("to"), F.col("to").alias("next"))
            points = points.join(onward, "to", "left").select("id", F.coalesce("next", "to").alias("to"))
        points = scratch.store(points, "points")

        if labels is None:
            ends = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            after = ends.select("id", F.col("id").alias("root"))
        else:
            after = labels
        after = scratch.store(follow(after, "root", points).select("id", "root"), "labels")
        shorter = scratch.store(redraw(follow(follow(edges, "a", points), "b", points)), "edges")
        scratch.drop(edges, points, *([labels] if labels is not None else []))
        edges, labels = shorter, after
    if not left:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root")) if labels is None else labels
    points = scratch.store(edges.coalesce(1).mapInArrow(_follow_few, "id long, to long"), "points")
    scratch.drop(edges)
    if labels is None:
        return points.withColumnRenamed("to", "root")
    after = scratch.store(follow(labels, "root", points).select("id", "root"), "labels")
    scratch.drop(labels, points)
    return after
