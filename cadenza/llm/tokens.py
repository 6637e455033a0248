"""Token ids of whole texts by a byte-level BPE tokenizer file, with repeated words encoded once.

A byte-level BPE of this family never joins letters across a space that
begins a word, so a text may be cut there and each distinct piece encoded
once.  The ids equal those of the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

END_OF_TEXT = 2
#: Pieces that a worker process keeps encoded, twice at most: those of late and those before.
CACHED_PIECES = 300_000

_ODD_SPACE = re.compile(r" (?=\s|\Z)")
_MARKS = re.compile(r"[!-/:-@\[-`{-~]+\Z")


class TextEncoder:
    """Encode texts with the tokenizers library; the name of a special token in a text is that token."""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_special = re.compile("|".join(names) or r"(?!)").search
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.pieces: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Have the ids of all ``pieces``, each after a space, at hand as int32 bytes."""
        if len(self.pieces) > CACHED_PIECES:
            self.before, self.pieces = self.pieces, {}
        self._encode(pieces.difference(self.pieces))

    def _encode(self, missing: set[str]) -> None:
        known = missing & self.before.keys()
        self.pieces.update({piece: self.before[piece] for piece in known})
        plain, marked = [], []
        for piece in missing - known:
            marks = _MARKS.search(piece)
            if marks and piece[:marks.start()].isalpha():
                marked.append((piece, piece[:marks.start()], marks[0]))  # letters and marks are never joined
            elif " " in piece:
                self.pieces[piece] = self._ids(" " + piece)
            else:
                plain.append(piece)
        if marked:
            self._encode({stem for _, stem, _ in marked}.difference(self.pieces, plain))
        # Many at a time: among them, only the first token of a piece has a space.
        lines = [" " + " ".join(plain[i:i + 200]) for i in range(0, len(plain), 200)]
        if lines:
            ids = np.concatenate([np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            at = np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * 4
            ids, at = ids.tobytes(), at.tolist()
            self.pieces.update(zip(plain, map(ids.__getitem__, map(slice, at, at[1:]))))
        for piece, stem, marks in marked:
            if marks not in self.marks:
                self.marks[marks] = self._ids(marks)
            self.pieces[piece] = self.pieces[stem] + self.marks[marks]

    def encode(self, texts: list[str | None], end: int = END_OF_TEXT) -> list[np.ndarray]:
        """int32 ids of each whole text, then ``end``; NULL is an empty text."""
        # A text with a special token is encoded whole: its name may lie across words.
        special = {i: self._ids(text) for i, text in enumerate(texts) if text and self.has_special(text)}
        cut = [_words(text or "") if i not in special else [""] for i, text in enumerate(texts)]
        heads = [pieces.pop(0) for pieces in cut]
        self.learn(set().union(*cut))
        ids_of, last = self.pieces.__getitem__, np.int32(end).tobytes()
        return [np.frombuffer(special.get(i, self._ids(head) if head else b"") + b"".join(map(ids_of, pieces)) + last, np.int32)
                for i, (head, pieces) in enumerate(zip(heads, cut))]


def shared_encoder(tokenizer: bytes) -> TextEncoder:
    """The encoder of this worker process, which serves many tasks one after the other.

    Task functions are new in each task, so it is kept on a module of its own.
    """
    kept = sys.modules.setdefault("cadenza text encoders", ModuleType("encoders")).__dict__
    name = hashlib.sha256(tokenizer).hexdigest()
    if name not in kept:
        kept[name] = TextEncoder(tokenizer)
    return kept[name]


def _words(text: str) -> list[str]:
    """Cut at each space that begins a word; the space itself goes."""
    if not _ODD_SPACE.search(text):
        return text.split(" ")
    return re.split(r" (?=\S)", text)


def read_tokenizer(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def with_checksums(table: DataFrame, column: str = "ids") -> DataFrame:
    """Replace a column of token ids by ids_crc32, the CRC of the ids as little-endian unsigned 32-bit integers."""
    kept = [name for name in table.columns if name != column]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(column)
            flat = memoryview(np.ascontiguousarray(ids.flatten().to_numpy(), "<i4")).cast("B")
            at = (np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy()))) * 4).tolist()
            sums = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), sums], names=[*kept, "ids_crc32"])

    schema = StructType([*(table.schema[name] for name in kept), StructField("ids_crc32", LongType())])
    return table.mapInArrow(run, schema)
