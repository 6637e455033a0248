"""Pack documents into as few token sequences of a fixed length as possible.

Best-fit decreasing puts the longest piece first, each into the open sequence
with the least room that still holds it.  Pieces of equal length are
interchangeable, so what decides is how many there are of each length.  That
histogram has one entry for each length at most, however large the corpus, and
is packed at once; every piece then finds its place from its rank among the
pieces of its length.  The result is that of packing the whole corpus in one
run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadenza.llm import words as W
from cadenza.llm.storage import Scratch
from cadenza.llm.token_files import file_options
from cadenza.llm.tokens import shared_encoder, with_checksums

PIECE = "part int, doc_id long, piece int, start long, length long, turn long, ids array<int>"


class RoomTree:
    """Segment tree over the room that open sequences have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.sequences: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences from number ``first`` on have ``room`` left."""
        if room and count:
            self.sequences[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.sequences[room].pop()
        self._mark(room)
        return taken

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.open[node] = bool(self.sequences[room])
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room that holds ``length``."""
        node = self.leaves + length
        while not self.open[node]:
            while node % 2:  # a right child: nothing further on below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length.

    Returns runs (length, rank, sequence, each, offset): from ``rank`` on among
    the pieces of that length, ``each`` pieces go into every sequence from
    number ``sequence`` on, the first of them at ``offset``.
    """
    tree, runs, opened = RoomTree(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = capacity, opened
                have = -(-left // (capacity // length))
                opened += have
            else:
                first, have = tree.take(room)
            each = room // length
            full = min(have, left // each)
            if full:
                runs.append((length, rank, first, each, capacity - room))
                tree.add(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if have > full and left:  # fewer than would fill one more sequence
                runs.append((length, rank, first + full, each, capacity - room))
                tree.add(room - left * length, first + full, 1)
                full, left = full + 1, 0
            tree.add(room, first + full, have - full)
    return runs


def cut_documents(docs: DataFrame, tokenizer: bytes, capacity: int) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text), cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes what is over.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, turns = shared_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in W.small_slices(batches):
            rows, pieces = [], []
            for doc, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                first = len(ids) % capacity or capacity
                ends = [*range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip([0, *ends], ends)):
                    rows.append((doc, piece, a, b - a, turns[b - a]))
                    turns[b - a] += 1
                    pieces.append(ids[a:b])
            doc, piece, start, length, turn = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(doc), part, np.int32)), batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                pa.array(start), pa.array(length), pa.array(turn), W.lists(pieces, pa.int32()),
            ], names=["part", "doc_id", "piece", "start", "length", "turn", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE)


def place_pieces(pieces: DataFrame, counted: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``.

    ``pieces`` have part, length and turn (their rank among those of their
    length and part); ``counted`` is a stored table of the same pieces.
    """
    by_part = counted.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(best_fit_decreasing(totals, capacity)), np.int64).reshape(-1, 5)
    before = by_part.select("length", "part", (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", F.col("before") + F.col("turn")).drop("before", "turn", "part")
    names = [name for name in ranked.columns if name != "rank"]
    # A rank is below 2 ** 40, a length below 2 ** 23.
    order = runs[:, 0] << 40 | runs[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, from_rank, sequence, each, offset = runs[np.searchsorted(order, length << 40 | rank, "right") - 1].T
            nth = rank - from_rank
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in names), pa.array(sequence + nth // each), pa.array(offset + nth % each * length)],
                names=[*names, "sequence_id", "offset"])

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(place, StructType([*(ranked.schema[name] for name in names), *added]))


def pack_documents(docs: DataFrame, tokenizer: bytes, capacity: int = 1024, checksums: bool = False) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns for each piece doc_id, piece (from 0), start (tokens of its
    document before it), length, ids, sequence_id and offset (place in the
    sequence, without gaps).  With ``checksums`` the ids give way to their CRC.
    NULL and empty texts are one end token.  Repeated rows are packed each.
    """
    pieces = Scratch(docs.sparkSession).store(cut_documents(docs, tokenizer, capacity), "pieces", **file_options())
    return place_pieces(with_checksums(pieces) if checksums else pieces, pieces, capacity)
