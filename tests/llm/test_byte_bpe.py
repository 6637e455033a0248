"""Byte-level BPE against the tiktoken library, on made-up texts."""
import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from cadenza.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, encode_texts, read_ranks, round_trip_report, vocabulary

RANDOM = random.Random(3)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs, special_tokens={})


def test_every_token_encodes_to_itself(ranks):
    encoder = ByteBpe(ranks)
    encoder.whole = {}  # so that the model has to merge each one
    readable = {token.decode(): np.uint32(i).tobytes() for i, token in enumerate(vocabulary(ranks)) if token.isascii()}
    encoder._encode_matches(set(readable))
    assert encoder.matches == readable


def test_documents(spark, ranks, library):
    texts = ["".join(RANDOM.choice(["th", "e", "ing", " ", "  ", "\n", "\t ", "\x1c", "　", "é", "é", "中", "½", "7", "'s", "'S", "!?", "😀"])
                     for _ in range(RANDOM.randint(1, 60))) for _ in range(400)]
    texts += ["", None, " ", "<|endoftext|> <unk>", "The same row.", "The same row.", "long" * 40_000, "a b\n" * 20_000, "ĀĠ"]
    rows = [*enumerate(texts), (None, "No id.")]
    docs = spark.createDataFrame([(i, text, "old", "old") for i, text in rows], "doc_id long, text string, IDS string, decoded string")
    want = []
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        want.append((str(i), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = round_trip_report(docs.repartition(3), ranks).collect()
    assert sorted(want) == sorted((str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got)
    assert encode_texts(docs, ranks).columns == ["doc_id", "text", "decoded", "ids"]
    assert round_trip_report(docs.limit(0), ranks).count() == 0
