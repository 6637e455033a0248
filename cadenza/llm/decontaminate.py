"""Find passages of benchmarks in training documents and cut them out.

A benchmark item is searched by its windows of consecutive words.  Each shard
of the corpus is indexed in its task (see ``phrase_index``), all windows are
looked up in it, and what they cover are the spans to remove.  Words that no
item has can't be in a hit, so the index holds only the stretches between them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm import words as W
from cadenza.llm.phrase_index import PhraseIndex
from cadenza.llm.rows import add_columns

#: Benchmark text looked up in one pass; more items take further passes.
PASS_BYTES = 16 << 20

MATCHES = "array<struct<start: int, end: int, from_char: int, to_char: int, item_id: string>>"


class Windows(NamedTuple):
    """Windows of benchmark items as symbols, counted from 1 in ``vocabulary``."""

    vocabulary: np.ndarray  # sorted word hashes
    symbols: np.ndarray  # a row for each window, 0 in front of short ones
    item: np.ndarray
    item_ids: list[str]


def windows_of(items: pa.Table, size: int) -> Windows:
    """All windows of ``size`` words; an item with fewer, but some, is one window."""
    words = W.scan(items.column("text"), W.ALPHANUMERIC)
    vocabulary = np.unique(words.hashes)
    symbols = np.searchsorted(vocabulary, words.hashes) + 1
    rows, item = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b > a:
            own = np.concatenate((np.zeros(max(0, size - (b - a)), np.int64), symbols[a:b]))
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
            item.append(np.full(len(rows[-1]), i))
    return Windows(vocabulary, np.concatenate(rows), np.concatenate(item), items.column("item_id").to_pylist())


def _stretches(symbols: np.ndarray, text_of: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of known words within a text, each followed by a 0, and the word that each symbol stands for."""
    known = symbols > 0
    begins = known & np.concatenate(([True], ~known[:-1] | (text_of[1:] != text_of[:-1])))
    stretch = np.cumsum(begins) - 1
    size = np.bincount(stretch[known], minlength=stretch[-1] + 1)
    word = np.flatnonzero(known)
    word = word[size[stretch[word]] >= shortest]
    if not len(word):
        return word, word
    last = np.append(stretch[word[1:]] != stretch[word[:-1]], True)
    at = np.arange(len(word)) + np.concatenate(([0], np.cumsum(last)[:-1]))
    text, origin = np.zeros(len(word) + np.count_nonzero(last), np.int64), np.full(len(word) + np.count_nonzero(last), -1)
    text[at], origin[at] = symbols[word], word
    return text, origin


def _look_up(windows: Windows):
    """What turns texts into their number of words and their matches."""
    size = np.count_nonzero(windows.symbols, axis=1)
    likely = np.zeros(1 << 16, bool)
    likely[windows.vocabulary & np.uint64(0xFFFF)] = True

    def matches(texts: pa.Array, words: W.Words) -> list[tuple[int, int, int, int]]:
        """(text, item, first word, last word exclusive) of stretches that an item's windows cover."""
        symbols = np.zeros(len(words.hashes), np.int64)
        maybe = np.flatnonzero(likely[words.hashes & np.uint64(0xFFFF)])
        if not len(size) or not len(maybe):
            return []
        place = np.minimum(np.searchsorted(windows.vocabulary, words.hashes[maybe]), len(windows.vocabulary) - 1)
        symbols[maybe] = np.where(windows.vocabulary[place] == words.hashes[maybe], place + 1, 0)
        text_of = np.repeat(np.arange(len(texts)), np.diff(words.first))
        text, origin = _stretches(symbols, text_of, int(size.min()))
        if not len(text):
            return []
        index = PhraseIndex(text, len(windows.vocabulary))
        low, high = index.search(windows.symbols)
        count = np.maximum(high - low, 0)
        if not count.any():
            return []
        window = np.repeat(np.arange(len(count)), count)
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(window))
        first = origin[index.locate(rows)]
        order = np.lexsort((first, windows.item[window], text_of[first]))
        window, first = window[order], first[order]
        doc, item, end = text_of[first], windows.item[window], first + size[window]
        # All windows of one item have the same length, so the end grows with the start.
        new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (first[1:] > end[:-1])))
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(doc)) - 1
        return list(zip(doc[begin].tolist(), item[begin].tolist(), first[begin].tolist(), end[last].tolist()))

    def columns(texts: pa.Array) -> list[pa.Array]:
        words = W.scan(texts, W.ALPHANUMERIC)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        chars: dict[int, np.ndarray] = {}
        for doc, item, a, b in matches(texts, words):
            if doc not in chars:  # code points before each byte
                data = np.frombuffer(texts[doc].as_py().encode(), np.uint8)
                chars[doc] = np.concatenate(([0], np.cumsum(data & 0xC0 != 0x80)))
            base = int(words.first[doc])
            found[doc].append({"start": a - base, "end": b - base, "from_char": int(chars[doc][words.start[a]]),
                               "to_char": int(chars[doc][words.end[b - 1]]), "item_id": windows.item_ids[item]})
        kind = pa.list_(pa.struct([*((name, pa.int32()) for name in ("start", "end", "from_char", "to_char")), ("item_id", pa.string())]))
        return [pa.array(np.diff(words.first)), pa.array(found, kind)]
    return columns


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Add n_words and matches to ``docs``, for the items of ``benchmark`` (item_id, text).

    A match is a stretch of a text that windows of one item cover: word
    positions start and end, code points from_char and to_char (ends
    exclusive) and the item_id.  NULL and wordless texts have no words and no
    matches; so have NULL and wordless items.  Repeated rows are judged each.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // PASS_BYTES + 1
    context = docs.sparkSession.sparkContext
    names = [name for name in docs.columns if name.lower() not in ("n_words", "matches")]
    found = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        shared = context.broadcast(tuple(windows_of(own.toArrow(), window_words)))
        docs = add_columns(docs, lambda shared=shared: _look_up(Windows(*shared.value)), f"n_words long, matches {MATCHES}")
        docs = docs.withColumnRenamed("matches", f"matches {k}")
        found.append(f"matches {k}")
    return docs.select(*(F.col(f"`{name}`") for name in names), "n_words", F.array_sort(F.concat(*(F.col(f"`{m}`") for m in found))).alias("matches"))


def hit_words(matches: Column) -> Column:
    """How many words the sorted ``matches`` cover, each counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(matches, start, lambda have, m: F.struct(
        (have.n + F.greatest(F.lit(0), m.end - F.greatest(have.reach, m.start))).alias("n"),
        F.greatest(have.reach, m.end).alias("reach")), lambda have: have.n.cast("long"))


def without_matches(text: Column, matches: Column) -> Column:
    """``text`` without what the sorted ``matches`` cover."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("reach"))
    return F.aggregate(matches, start, lambda have, m: F.struct(
        F.concat(have.kept, text.substr(have.reach + 1, F.greatest(F.lit(0), m.from_char - have.reach))).alias("kept"),
        F.greatest(have.reach, m.to_char).alias("reach")), lambda have: F.concat(have.kept, text.substr(have.reach + 1, F.length(text))))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """How much of each document benchmark items cover, and which items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids,
    sorted and joined by commas) and contaminated.
    """
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, window_words)
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", hit_words(F.col("matches")).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts; all rows and columns stay."""
    found = find_benchmark_passages(docs, benchmark, window_words)
    hit = F.size("matches") > 0
    return found.withColumn("text", F.when(hit, without_matches(F.col("text"), F.col("matches"))).otherwise(F.col("text"))).drop("n_words", "matches")
