"""Language identification: known words first, then ever shorter character n-grams.

Each known word votes with its log frequency in every language.  A word that
was never seen backs off to its longest character n-grams that were, so new
word forms still count, and only as much as their letters tell.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.rows import add_columns

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
UNDETERMINED = "und"
#: Word scores that a task keeps at hand.
CACHED_WORDS = 50_000


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word between its edges, marked by spaces; an edge alone is none."""
    marked = f" {word} " if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class Scores(NamedTuple):
    """Log frequencies of words, or of n-grams of one length: a row for each, a column for each language."""

    row: dict[str, int]
    table: np.ndarray


class WordRows(dict):
    """For each word the row of ``table`` with what one occurrence says.

    The last column is 1 for words that were seen themselves or share an n-gram
    of the greatest length with one, else 0.  The last row is for words of
    unseen letters, which tell nothing.
    """

    def __init__(self, known: list[Scores], languages: int):
        super().__init__(known[0].row)
        tables = [np.column_stack((scores.table, np.full(len(scores.table), float(size in (0, LONGEST_GRAM))))) for size, scores in enumerate(known)]
        self.known, self.words, self.first_free = known, tables[0], len(tables[0])
        self.free = self.first_free
        self.table = np.zeros((self.free + CACHED_WORDS + 1, languages + 1))
        self.table[:self.free] = self.words
        self.gram_table = np.concatenate(tables[1:])
        starts = np.cumsum([0, *(len(scores.table) for scores in known[1:])]).tolist()
        self.lengths = [(size, starts[size - 1], known[size].row) for size in range(LONGEST_GRAM, 0, -1)]

    def _longest_known(self, word: str) -> list[int]:
        """Rows of the word's longest n-grams that were seen."""
        for size, start, seen in self.lengths:
            if rows := [start + seen[g] for g in grams(word, size) if g in seen]:
                return rows
        return []

    def learn(self, words: Collection[str]) -> None:
        """Work out all of ``words`` that are new, at once."""
        self.make_room(len(words))
        found, starts, rows = [], [], []
        for word in words:
            if word not in self:
                if of_word := self._longest_known(word):
                    found.append(word)
                    starts.append(len(rows))
                    rows += of_word
                else:
                    self[word] = len(self.table) - 1
        if found:
            sums = np.add.reduceat(self.gram_table[rows], starts)
            end = self.free + len(found)
            self.table[self.free:end] = sums / np.diff([*starts, len(rows)])[:, None]
            self.update(zip(found, range(self.free, end)))
            self.free = end

    def make_room(self, words: int) -> None:
        """Forget worked-out words unless ``words`` more fit in; a text of very many words gets a larger table."""
        if max(self.free, len(self)) + words >= len(self.table):
            self.clear()
            self.update(self.known[0].row)
            self.free = self.first_free
            if self.free + words >= len(self.table):
                self.table = np.zeros((self.free + words + 1, self.table.shape[1]))
                self.table[:self.free] = self.words


class LanguageModel:
    """Scores by language; ``known[0]`` has words, ``known[n]`` n-grams."""

    def __init__(self, languages: list[str], known: list[Scores]):
        self.languages, self.known = languages, known

    @cached_property
    def rows(self) -> WordRows:
        return WordRows(self.known, len(self.languages))

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language of a whole text, its probability, and the share of familiar words."""
        words = Counter(LETTERS.findall((text or "").lower()))
        # The pattern takes signs such as a half or a square for letters.
        if not self.languages or not any(char.isalpha() for word in words for char in word):
            return UNDETERMINED, 0.0, 0.0
        self.rows.learn(words)
        rows = list(map(self.rows.__getitem__, words))
        *total, familiar = np.fromiter(words.values(), float, len(words)) @ self.rows.table[rows]
        odds = np.exp(np.array(total) - max(total))
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum()), float(familiar / words.total())


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts[lang].update(LETTERS.findall(text.lower()))
    for lang, words in counts.items():
        kinds = [words]
        for size in range(1, LONGEST_GRAM + 1):
            kinds.append(Counter())
            for word, n in words.items():
                for gram in grams(word, size):
                    kinds[-1][gram] += n
        for kind, seen in enumerate(kinds):
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(seen), pa.string()), "kind": pa.array([kind] * len(seen), pa.int32()),
                "gram": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})


def learn_languages(labelled: DataFrame, texts_per_language: int = 1000, entries: int | None = 40_000) -> LanguageModel:
    """Learn from (text, lang) rows; rows with a NULL in either are left out.

    About ``texts_per_language`` texts of each language are read, picked by
    their hash, and the ``entries`` most frequent words and n-grams of each
    length are kept (None: all), so the model's size doesn't grow with the corpus.
    Without labelled rows the model knows no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [Scores({}, np.zeros((0, 0)))] * (LONGEST_GRAM + 1))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / sizes[lang]))])
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = (picked.mapInArrow(_count, "lang string, kind int, gram string, n long")
              .groupBy("kind", "gram").pivot("lang", languages).agg(F.sum("n")).na.fill(0))
    columns = [F.col(f"`{lang}`") for lang in languages]
    counts = counts.select("kind", "gram", F.array(*columns).alias("n"), sum(columns, F.lit(0)).alias("all")).persist()
    known = []
    for kind in range(LONGEST_GRAM + 1):
        top = counts.where(F.col("kind") == kind)
        top = (top.orderBy(F.desc("all"), "gram").limit(entries) if entries else top).select("gram", "n").toArrow()
        n = top.column("n").combine_chunks().flatten().to_numpy().reshape(-1, len(languages)) + 0.1
        known.append(Scores({gram: row for row, gram in enumerate(top.column("gram").to_pylist())}, np.log(n / n.sum(axis=0))))
    counts.unpersist()
    return LanguageModel(languages, known)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and familiar (0 to 1) to ``docs``; only text is looked at.

    The score compares the learnt languages with each other.  ``familiar`` is
    the share of words that were seen in learning or have a long n-gram that
    was; it is near 0 for a text in none of these languages.  Texts that are
    NULL or hold no letter are ``und`` with 0 for both.  Existing columns of
    these names are replaced.
    """
    # Bounded by the entries that the model keeps.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.known))

    def make():
        model = LanguageModel(*shared.value)

        def columns(texts: pa.Array) -> list[pa.Array]:
            found = [model.identify(text) for text in texts.to_pylist()]
            return [pa.array([x[0] for x in found], pa.string()), *(pa.array([x[k] for x in found], pa.float64()) for k in (1, 2))]
        return columns

    return add_columns(docs, make, "lang_pred string, score double, familiar double")


def language_predictions(docs: DataFrame, **learning) -> DataFrame:
    """Predict the language of all ``docs``, holding a quarter of them out of learning.

    Returns doc_id, held_out, lang_pred and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out), **learning)
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).select("doc_id", "held_out", "lang_pred", "score")
