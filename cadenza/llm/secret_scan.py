"""Find credentials in whole texts: all rules at once, in a single pass over the bytes.

The rules are compiled into one automaton that reports where a match of any
rule ends.  There, an automaton of the reversed rule finds the leftmost
start, and one of the rule itself the longest end.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.automaton import Automaton, backwards, compile_patterns, parse
from cadenza.llm.rows import add_columns


class Rule(NamedTuple):
    """A kind of secret: ``head`` then ``body``; a body of fewer than ``least`` bytes is no secret."""

    kind: str
    head: str
    body: str
    least: int


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", "", "AKIA[A-Z0-9]+", 18),
    # Hex digits are common in prose, so short runs are left to the automaton.
    Rule("hex", "", "[0-9a-f]{16,}", 16),
)

MORE_RULES = (
    Rule("private_key", "", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("code_host", "", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", "", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("cloud", "", "AIza[A-Za-z0-9_-]+", 39),
)


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        nodes = [parse(rule.head + rule.body) for rule in rules]
        self.all = compile_patterns(nodes, anywhere=True)
        self.forward = [compile_patterns([node], anywhere=False) for node in nodes]
        self.reverse = [compile_patterns([backwards(node)], anywhere=False) for node in nodes]
        self.heads = [compile_patterns([parse(rule.head)], anywhere=False) for rule in rules]

    @staticmethod
    def _longest(automaton: Automaton, data: bytes, positions: range) -> int:
        """Length of the longest match among the bytes at ``positions``."""
        state, best = 256, 0
        for n, i in enumerate(positions, 1):
            state = automaton.step[state + data[i]]
            if not state:
                break
            if automaton.accepts[state >> 8]:
                best = n
        return best

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of all secrets: leftmost, longest, and without overlap within a rule."""
        step, accepts = self.all.step, self.all.accepts
        ending = 256 * next(i for i, a in enumerate(accepts) if a)
        found, free_from, state = [], [0] * len(self.rules), 256
        for i, byte in enumerate(data):
            state = step[state + byte]
            if state >= ending:
                for k in accepts[state >> 8]:
                    if i < free_from[k]:
                        continue  # inside the match before
                    size = self._longest(self.reverse[k], data, range(i, free_from[k] - 1, -1))
                    if not size:
                        continue  # it would begin inside the match before
                    start = i + 1 - size
                    end = free_from[k] = start + self._longest(self.forward[k], data, range(start, len(data)))
                    head = self._longest(self.heads[k], data, range(start, end)) if self.rules[k].head else 0
                    if end - start - head >= self.rules[k].least:
                        found.append((start, k, end))
        return sorted(found)


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets`` to ``docs``: kind, start and end (code points, end exclusive).

    They are sorted by start, then in the order of the rules.  NULL and empty
    texts have none; repeated rows are searched each.
    """
    scanner = SecretScanner(rules)

    def columns(texts: pa.Array) -> list[pa.Array]:
        out = []
        for text in texts.to_pylist():
            data = (text or "").encode()
            spans = scanner.spans(data)
            if spans and len(data) > len(text):  # code points before each byte
                chars = np.concatenate(([0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))).tolist()
                spans = [(chars[a], k, chars[b]) for a, k, b in spans]
            out.append([{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans])
        return [pa.array(out, pa.list_(SPAN))]

    return add_columns(docs, lambda: columns, "secrets array<struct<kind: string, start: int, end: int>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of each document as counts, a digest of the base kinds and a list.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 and spans; a span
    is written kind:start:end, and spans are joined by commas.
    """
    base = [rule.kind for rule in BASE_RULES]
    secrets = F.col("secrets")

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def of_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda s: s.kind.isin(*kinds))

    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written(of_kind(*base)), 256).alias("base_sha256"), written(secrets).alias("spans"))
