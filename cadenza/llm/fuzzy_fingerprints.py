"""Fingerprints of whole texts that stay alike when parts of a text change.

A hash rolls over the last seven bytes of a text, and where its low bits are
all ones a chunk ends.  Each chunk gives one character of a signature, so an
edit changes few of them.  The block size, the mean length of a chunk, is the
smallest power of two for which a text has at most 64 chunks.  A fingerprint
is ``size:signature:signature at twice the size``, and two fingerprints are
compared by edit distance where they share a block size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm import words as W
from cadenza.llm.storage import Scratch

WINDOW, MOST_CHUNKS, SMALLEST = 7, 64, 2
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(texts: list[str]) -> list[str]:
    data, at = W.text_bytes(pa.array(texts, pa.string()))
    powers = W.Rolling(data)
    begin = np.repeat(at[:-1], np.diff(at))
    place = np.arange(len(data))
    rolled = powers.hashes(np.maximum(begin, place - WINDOW + 1), place + 1)
    ends = np.flatnonzero(rolled & np.uint64((1 << SMALLEST) - 1) == (1 << SMALLEST) - 1)
    open_bits = ~rolled[ends]
    level = np.bitwise_count((open_bits & (~open_bits + np.uint64(1))) - np.uint64(1))  # trailing ones of the hash
    ends += 1
    first = np.searchsorted(ends, at, "right")
    out = []
    for a, b, i, j in zip(at[:-1].tolist(), at[1:].tolist(), first[:-1].tolist(), first[1:].tolist()):
        own, depth = ends[i:j], level[i:j]
        size = SMALLEST
        while np.count_nonzero(depth >= size) >= MOST_CHUNKS:
            size += 1
        signatures = []
        for bits in (size, size + 1):
            cuts = np.unique(np.concatenate(([a], own[depth >= bits], [b])))
            signatures.append(ALPHABET[powers.hashes(cuts[:-1], cuts[1:]) >> np.uint64(58)].tobytes().decode())
        out.append(f"{1 << size}:{signatures[0]}:{signatures[1]}")
    return out


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements from ``a`` to ``b``, a row of the table at a time as bits."""
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, char in enumerate(a):
        where[char] = where.get(char, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, distance = full, 0, len(a)
    for char in b:
        same = where.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 | 1, fall << 1
        up, down = (fall | ~(level | rise)) & full, rise & level & full
    return distance


def likeness(a: str, b: str) -> float:
    """From 0 to 1: the share of signature characters that need no edit; 0 without a common block size."""
    if a == b:
        return 1.0
    (size_a, *own), (size_b, *other) = a.split(":"), b.split(":")
    size_a, size_b = int(size_a), int(size_b)
    pairs = [(x, y) for i, x in enumerate(own) for j, y in enumerate(other) if size_a << i == size_b << j and (x or y)]
    return max((1 - edit_distance(x, y) / max(len(x), len(y)) for x, y in pairs), default=0.0)


FACTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
Row = tuple[int | None, str, str]  # doc_id, text, fingerprint


def _compare(rows: list[Row], followers: list[Row]) -> dict[str, list]:
    edited = []
    for (_, text, _), (_, after, _) in zip(rows, followers):
        n = len(text) // 3
        edited.append(text[:len(text) - n] + after[:n])
    prints = fingerprints(edited)
    return {
        "doc_id": [r[0] for r in rows], "n_chars": [len(r[1]) for r in rows],
        "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        "fingerprint": [r[2] for r in rows], "edited_fingerprint": prints,
        "near_edited": [likeness(r[2], x) for r, x in zip(rows, prints)],
        "near_next": [likeness(r[2], f[2]) for r, f in zip(rows, followers)],
    }


KINDS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64(), "part": pa.int32()}


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, KINDS.get(k, pa.string())) for k, v in columns.items()], names=[*columns])


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint all ``docs`` (doc_id, text) and a version of each that its neighbour was spliced into.

    In descending order of doc_id (repeated ids by text, NULL ids last), the
    last third of a text is replaced by as many characters from the start of
    the next one; after the last comes the first.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to
    the edited text) and near_next (to the next document).  NULL is empty.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = held = None
        for batch in W.small_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rows = [*([held] if held else []), *zip(batch.column("doc_id").to_pylist(), texts, fingerprints(texts))]
            first, held = first or rows[0], rows[-1]
            facts = _compare(rows[:-1], rows[1:])
            yield _batch(facts | {name: [None] * len(facts["doc_id"]) for name in ("part", "first_text", "last_text")})
        if held:  # its neighbour is in the next partition
            facts = dict.fromkeys(_compare([], []), [None]) | {"doc_id": [held[0]]}
            yield _batch(facts | {"part": [TaskContext.get().partitionId()], "first_text": [first[1]], "last_text": [held[1]]})

    def compare_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own, after = (column.to_pylist() for column in batch.columns)
            yield _batch(_compare([*zip(ids, own, fingerprints(own))], [(None, text, x) for text, x in zip(after, fingerprints(after))]))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(F.desc("doc_id"))
    ordered = ordered.sortWithinPartitions(F.desc("doc_id"), "text")
    stored = Scratch(docs.sparkSession).store(ordered.mapInArrow(compare, f"{FACTS}, part int, first_text string, last_text string"), "fingerprints")
    # One row for each partition.
    ends = stored.where("part is not null").select("doc_id", "part", "first_text", "last_text")
    order = Window.orderBy("part")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = ends.select("doc_id", "last_text", F.coalesce(F.lead("first_text").over(order), F.first("first_text").over(whole)).alias("next_text"))
    inner = stored.where("part is null").drop("part", "first_text", "last_text")
    return inner.unionByName(ends.mapInArrow(compare_ends, FACTS))
