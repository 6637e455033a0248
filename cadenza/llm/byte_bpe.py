"""Byte-level BPE by a file of ranks, run as a sentencepiece model.

A rank file lists the bytes of each token with its rank, which is also its id.
The model is written from it directly: every byte has a character of its own,
so each token is a piece of text, and the negative rank is its score.  Merging
the best-scored pair first is then merging the lowest rank first.  Texts are
cut by the split pattern before, and nothing is normalised.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.rows import add_columns

#: Cuts a text into what is encoded separately: endings like 's, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A space that begins a word begins a new match of the pattern, too.
_WORD_START = re.compile(r" (?=\S)")

#: Byte b is the character FIRST_CHARACTER + b: letters, which the model takes as they are.
FIRST_CHARACTER = 0x100
_CHARACTERS = {byte: chr(FIRST_CHARACTER + byte) for byte in range(256)}

#: Pieces of text that an encoder remembers before it starts anew.
CACHED_PIECES = 500_000


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def vocabulary(ranks: bytes) -> list[bytes]:
    """The bytes of each token by its id, from lines of base64 text and rank."""
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("the ranks aren't the numbers from 0 on")
    return [token for _, token in pairs]


def _as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_CHARACTERS)


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece i is token i; one more piece stands for the unknown."""
    pieces = [_field(1, _as_characters(token).encode()) + _field(2, -float(rank)) for rank, token in enumerate(tokens)]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))  # BPE, number of pieces, id of the unknown one
    # No table of replacements, no space in front, no spaces removed or escaped.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in [*pieces, unknown]) + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encoder and decoder of one task; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.tokens = vocabulary(ranks)
        self.whole = {token: struct.pack("<I", i) for i, token in enumerate(self.tokens)}
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.split = regex.compile(pattern).findall
        self.matches: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encode_matches(self, matches: set[str]) -> None:
        """Have the ids of each match of the pattern at hand: one token, or what the model merges."""
        merged = []
        for match in matches.difference(self.matches):
            data = match.encode()
            if data in self.whole:
                self.matches[match] = self.whole[data]
            else:
                merged.append((match, _as_characters(data)))
        if merged:
            ids = self.model.encode([text for _, text in merged], num_threads=1)
            self.matches.update((match, struct.pack(f"<{len(own)}I", *own)) for (match, _), own in zip(merged, ids))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        found = [self.split(piece) for piece in pieces]
        self._encode_matches(set(chain.from_iterable(found)))
        return [b"".join(map(self.matches.__getitem__, matches)) for matches in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; NULL is an empty text."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces, self.matches = {}, {}
        cut = [_WORD_START.split(text or "") for text in texts]
        heads = self._encode_pieces([pieces.pop(0) for pieces in cut])
        missing = [*set(chain.from_iterable(cut)).difference(self.pieces)]
        self.pieces.update(zip(missing, self._encode_pieces([" " + piece for piece in missing])))
        return [head + b"".join(map(self.pieces.__getitem__, pieces)) for head, pieces in zip(heads, cut)]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``ids``: the token ids of every whole text as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids.  Special tokens aren't known, so their
    names in a text are ordinary text.  All rows and other columns stay; a
    column named ids, in any case, is replaced.
    """
    def make() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = ByteBpe(ranks, pattern)
        return lambda texts: [pa.array(encoder.encode(texts.to_pylist()), pa.binary())]

    return add_columns(docs, make, "ids binary")


def decode_ids(table: DataFrame, ranks: bytes) -> DataFrame:
    """``table`` with ``decoded``: the bytes that its ``ids`` stand for; NULL ids give none."""
    def make() -> Callable[[pa.Array], list[pa.Array]]:
        decoder = ByteBpe(ranks)
        return lambda ids: [pa.array(map(decoder.decode, ids.to_pylist()), pa.binary())]

    return add_columns(table, make, "decoded binary", "ids")


def round_trip_report(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode ``docs`` (doc_id, text): number of tokens and digests of ids and decoded bytes."""
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks).drop("text"), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
