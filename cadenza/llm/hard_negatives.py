"""Hard negatives for anchors: rows of another label that score close to a positive.

Scores are integer inner products.  Anchors and rows are dealt into blocks, and
each pair of blocks is one task's work: a matrix product by Strassen's
recursion, of which only each anchor's best rows leave the task.  The best of
several blocks merge into the best of all.  This runs twice, since the positives
of an anchor say in which window of scores its negatives lie.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import Scratch
from cadenza.llm.vectors import matrix

#: Rows and anchors of one pair of blocks, which a task holds in memory.
ROWS, ANCHORS = 8192, 65536
#: Scores of one product, and the side from which on a product isn't cut any more.
TILE, LEAF = 1024, 16
LEAST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices with seven half-size products instead of eight.

    Odd sides get a row or column of zeros.  Integer sums are exact, so the
    result is that of the plain product.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j], out[:i, j:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :j], out[i:, j:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:rows, :columns]


class Best:
    """The ``most`` best (score, id) of each of ``slots`` heaps: higher scores first, then smaller ids."""

    def __init__(self, slots: int, most: int):
        self.most = most
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(slots, LEAST)  # of a full heap: lower scores needn't be added

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Merge in row i of ``scores`` where ``allowed``, for the heap ``slots[i]``."""
        allowed = allowed & (scores >= self.worst[slots][:, None])
        if scores.shape[1] > self.most:
            nth = np.partition(np.where(allowed, scores, LEAST), -self.most, axis=1)[:, -self.most]
            allowed &= scores >= nth[:, None]
        row, column = np.nonzero(allowed)
        slot, score, own = (np.concatenate(pair) for pair in (
            (self.slot, slots[row]), (self.score, scores[row, column]), (self.id, ids[column])))
        order = np.lexsort((own, ~score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.most
        self.slot, self.score, self.id = slot[kept], score[order][kept], own[order][kept]
        full = place[kept] == self.most - 1
        self.worst[self.slot[full]] = self.score[full]


def _best_of_blocks(anchors: DataFrame, rows: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``task`` makes of each pair of a block of anchors and a block of rows."""
    n_anchors, n_rows = (max(1, -(-table.count() // most)) for table, most in ((anchors, ANCHORS), (rows, ROWS)))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, copied to each block of the other table."""
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .repartition(n_anchors * n_rows, "anchor_block", "row_block").groupBy("anchor_block", "row_block"))

    return dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows).cogroup(
        dealt(rows, "row_block", n_rows, "anchor_block", n_anchors)).applyInArrow(task, schema)


def _scores(anchors: pa.Table, rows: pa.Table):
    """Tiles of the product of two blocks: anchors from, anchors to, rows from, rows to, scores."""
    if not len(anchors) or not len(rows):
        return
    width = max(max(table.column("x").combine_chunks().value_lengths().to_pylist()) for table in (anchors, rows))
    a, b = matrix(anchors.column("x"), width), matrix(rows.column("x"), width).T
    for i in range(0, len(anchors), TILE):
        for j in range(0, len(rows), TILE):
            yield slice(i, i + TILE), slice(j, j + TILE), strassen(a[i:i + TILE], b[:, j:j + TILE])


def _find_positives(most: int):
    def task(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, label = (anchors.column(name).to_numpy() for name in ("vec_id", "label"))
        ids, labels = (rows.column(name).to_numpy() for name in ("vec_id", "label"))
        best = Best(len(own), most)
        for i, j, scores in _scores(anchors, rows):
            allowed = (label[i, None] == labels[None, j]) & (own[i, None] != ids[None, j])
            best.add(np.arange(len(own))[i], scores, ids[j], allowed)
        return pa.table({"anchor_id": own[best.slot], "positive_id": best.id, "positive_score": best.score})
    return task


def _find_negatives(most: int, low: int, high: int):
    def task(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        own, label = (anchors.column(name).to_numpy() for name in ("vec_id", "label"))
        ids, labels = (rows.column(name).to_numpy() for name in ("vec_id", "label"))
        positives = anchors.column("positives").combine_chunks()
        of, flat = pc.list_parent_indices(positives).to_numpy(), positives.flatten()
        positive, score = (flat.field(name).to_numpy() for name in ("positive_id", "positive_score"))
        # The window in whole scores: Python's integers can't overflow.
        least = np.array([-(-low * s // 100) for s in score.tolist()], np.int64)
        greatest = np.array([high * s // 100 for s in score.tolist()], np.int64)
        nth = np.arange(len(of)) - np.searchsorted(of, of)
        best = Best(len(of), most)
        for i, j, scores in _scores(anchors, rows):
            other = label[i, None] != labels[None, j]
            for k in range(nth.max(initial=-1) + 1):
                slots = np.flatnonzero((nth == k) & (of >= i.start) & (of < i.stop))
                mine = of[slots] - i.start
                within = (scores[mine] >= least[slots, None]) & (scores[mine] <= greatest[slots, None])
                best.add(slots, scores[mine], ids[j], other[mine] & within)
        return pa.table({"anchor_id": own[of[best.slot]], "positive_id": positive[best.slot], "positive_score": score[best.slot],
                         "negative_id": best.id, "negative_score": best.score})
    return task


def _first(found: DataFrame, heap: tuple[str, ...], score: str, tie: str, most: int) -> DataFrame:
    """Merge the heaps of all blocks: the first ``most`` of each, with their rank from 1."""
    order = Window.partitionBy(*heap).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label in a window of scores.

    ``vectors`` have vec_id (long), label (long) and x (array<long>); a row's
    score is its inner product with the anchor, and higher scores come first,
    ties by smaller vec_id.  The positives of an anchor are its first
    ``positives`` other rows of the same label.  The negatives score ``low`` to
    ``high`` percent of the positive, ends included; at most ``negatives`` are
    returned, with their rank from 1.

    Rows with a NULL take no part.  Of rows that share a vec_id, the one with
    the smallest label, then vector, counts.  Shorter vectors go on with zeros.
    Scores must fit a long.  Without anchors, positives or negatives there are
    no rows.
    """
    scratch = Scratch(vectors.sparkSession)
    known = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "x").dropna()
    single = known.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.label", "row.x")
    rows = scratch.store(single, "vectors")
    anchors = rows.where(is_anchor)

    found = _best_of_blocks(anchors, rows, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    chosen = _first(found, ("anchor_id",), "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = scratch.store(anchors.join(chosen, "vec_id"), "anchors")

    found = _best_of_blocks(paired, rows, _find_negatives(negatives, low, high),
                            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = _first(found, ("anchor_id", "positive_id"), "negative_score", "negative_id", negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
