"""Many patterns as one deterministic automaton over bytes.

Patterns are turned into one nondeterministic automaton, subset construction
makes it deterministic, and states that behave alike are merged.  The result
is a flat transition array.  Patterns may use literals, ``\\\\`` escapes
(``\\\\xHH`` included), ``[...]`` classes, groups, ``|``, ``?``, ``*``, ``+``
and ``{m}``, ``{m,}`` or ``{m,n}``; ``(?i:...)`` ignores the case of ASCII letters.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A parsed pattern: ("bytes", set), ("all", parts), ("any", parts) or ("repeat", part, least, most or None).
Node = tuple


def parse(pattern: str) -> Node:
    at = 0

    def peek(token: str) -> bool:
        return pattern.startswith(token, at)

    def char() -> int:
        nonlocal at
        if peek("\\x"):
            at += 4
            return int(pattern[at - 2:at], 16)
        at += 1 + peek("\\")
        return ord(pattern[at - 1])

    def either_case(found: set[int], fold: bool) -> frozenset[int]:
        return frozenset(found | {b ^ 32 for b in found if fold and chr(b).isalpha()})

    def atom(fold: bool) -> Node:
        nonlocal at
        if peek("("):
            inner = fold or peek("(?i:")
            at += 4 if peek("(?i:") else 1
            node = choice(inner)
            at += 1
            return node
        if peek("["):
            at += 1
            found: set[int] = set()
            while not peek("]"):
                first = last = char()
                if peek("-") and not peek("-]"):
                    at += 1
                    last = char()
                found.update(range(first, last + 1))
            at += 1
            return "bytes", either_case(found, fold)
        return "bytes", either_case({char()}, fold)

    def repeated(fold: bool) -> Node:
        nonlocal at
        node = atom(fold)
        while at < len(pattern) and pattern[at] in "?*+{":
            if peek("{"):
                end = pattern.index("}", at)
                least, comma, most = pattern[at + 1:end].partition(",")
                node = "repeat", node, int(least), int(most) if most else None if comma else int(least)
                at = end + 1
            else:
                node = ("repeat", node, *{"?": (0, 1), "*": (0, None), "+": (1, None)}[pattern[at]])
                at += 1
        return node

    def choice(fold: bool) -> Node:
        nonlocal at
        options: list[list[Node]] = [[]]
        while at < len(pattern) and not peek(")"):
            if peek("|"):
                at += 1
                options.append([])
            else:
                options[-1].append(repeated(fold))
        return "any", [("all", parts) for parts in options]

    return choice(False)


def backwards(node: Node) -> Node:
    """The pattern that matches the same strings read from their end."""
    kind, *rest = node
    if kind == "bytes":
        return node
    if kind == "repeat":
        return "repeat", backwards(rest[0]), *rest[1:]
    return kind, [backwards(x) for x in (rest[0][::-1] if kind == "all" else rest[0])]


class Automaton(NamedTuple):
    """``step[256 * state + byte]`` is 256 * the next state; state 0 is dead, state 1 the start.

    States in which a pattern ends come last.
    """

    step: list[int]
    accepts: list[tuple[int, ...]]  # for each state, which patterns end here


def compile_patterns(patterns: Sequence[Node], anywhere: bool) -> Automaton:
    """One automaton for all ``patterns``; with ``anywhere``, a match may begin at each byte."""
    moves: list[list[tuple[frozenset[int], int]]] = []
    free: list[list[int]] = []
    ends: dict[int, int] = {}

    def state() -> int:
        moves.append([])
        free.append([])
        return len(moves) - 1

    def add(node: Node, a: int) -> int:
        """Lay ``node`` from state ``a`` on; returns where it ends."""
        kind, *rest = node
        if kind == "bytes":
            moves[a].append((rest[0], b := state()))
            return b
        if kind == "all":
            for part in rest[0]:
                a = add(part, a)
            return a
        b = state()
        if kind == "any":
            for part in rest[0]:
                free[a].append(c := state())
                free[add(part, c)].append(b)
            return b
        part, least, most = rest
        for _ in range(least):
            a = add(part, a)
        if most is None:
            free[a].append(c := state())
            free[add(part, c)].append(c)
            free[c].append(b)
            return b
        for _ in range(most - least):
            free[a].append(b)
            a = add(part, a)
        free[a].append(b)
        return b

    start = state()
    for k, node in enumerate(patterns):
        free[start].append(a := state())
        ends[add(node, a)] = k

    def spread(states: set[int]) -> frozenset[int]:
        todo = [*states]
        while todo:
            for b in free[todo.pop()]:
                if b not in states:
                    states.add(b)
                    todo.append(b)
        return frozenset(s for s in states if moves[s] or s in ends)

    # Bytes that no pattern tells apart share a class.
    told = np.zeros(256, np.int64)
    for found in {bytes_ for own in moves for bytes_, _ in own}:
        inside = np.isin(np.arange(256), [*found])
        told = np.unique(2 * told + inside, return_inverse=True)[1]
    sample = [int(np.argmax(told == c)) for c in range(told.max() + 1)]

    first = spread({start})
    numbers, todo, table = {frozenset(): 0, first: 1}, [frozenset(), first], []
    for subset in todo:
        row = []
        for byte in sample:
            after = {b for s in subset for found, b in moves[s] if byte in found}
            after = spread(after | {start} if anywhere and subset else after)
            if after not in numbers:
                numbers[after] = len(todo)
                todo.append(after)
            row.append(numbers[after])
        table.append(row)
    accepts = [tuple(sorted({ends[s] for s in subset if s in ends})) for subset in todo]

    # Split blocks of states until all states of a block go to the same blocks.
    steps = np.array(table)
    kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    block = np.array([kinds[a] for a in accepts])
    while True:
        _, split = np.unique(np.column_stack((block, block[steps])), axis=0, return_inverse=True)
        split = split.ravel()
        if split.max() == block.max():
            break
        block = split
    # Dead state, start, other states, then those where a pattern ends.
    first_of = {int(b): i for i, b in reversed([*enumerate(block)])}
    order = sorted(first_of, key=lambda b: (bool(accepts[first_of[b]]), first_of[b]))
    place = np.argsort(order)
    full = place[block[steps[[first_of[b] for b in order]]]][:, told] * 256
    return Automaton(full.ravel().tolist(), [accepts[first_of[b]] for b in order])
