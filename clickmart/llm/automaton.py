"""One deterministic automaton for many patterns: subset construction, then minimisation.

Patterns are regular expressions over bytes: literals, ``\\xHH`` and other escapes, classes,
groups, ``|``, ``?``, ``+``, ``*`` and ``{m,}``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NO_STATE = 0  # a state that no byte leaves and that accepts nothing


def parse(pattern: str, ignore_case: bool = False) -> tuple:
    """A tree of ("set", bytes), ("cat", parts), ("alt", parts) and ("rep", part, least, most)."""
    at = 0

    def peek() -> str:
        return pattern[at:at + 1]

    def take() -> str:
        nonlocal at
        at += 1
        return pattern[at - 1]

    def char() -> int:
        nonlocal at
        c = take()
        if c == "\\" and peek() == "x":
            at += 3
            return int(pattern[at - 2:at], 16)
        return ord(take() if c == "\\" else c)

    def a_set(values) -> tuple:
        values = set(values)
        if ignore_case:
            values |= {ord(chr(v).swapcase()) for v in values if v < 128}
        return "set", frozenset(values)

    def atom() -> tuple:
        nonlocal at
        if peek() == "(":
            take()
            if pattern.startswith("?:", at):
                at += 2
            inside = choice()
            take()
            return inside
        if peek() != "[":
            return a_set([char()])
        take()
        values = []
        while peek() != "]":
            low = char()
            if peek() == "-" and pattern[at + 1] != "]":
                take()
                values += range(low, char() + 1)
            else:
                values.append(low)
        take()
        return a_set(values)

    def sequence() -> tuple:
        parts = []
        while peek() not in ("", "|", ")"):
            part = atom()
            if peek() in ("?", "*", "+"):
                least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[take()]
                part = "rep", part, least, most
            elif peek() == "{":
                take()
                least = ""
                while peek() != ",":
                    least += take()
                take()
                take()
                part = "rep", part, int(least), None
            parts.append(part)
        return "cat", parts

    def choice() -> tuple:
        parts = [sequence()]
        while peek() == "|":
            take()
            parts.append(sequence())
        return ("alt", parts) if len(parts) > 1 else parts[0]

    return choice()


def backwards(tree: tuple) -> tuple:
    """The tree of the reversed texts."""
    kind, inside, *rest = tree
    if kind == "cat":
        return kind, [backwards(x) for x in reversed(inside)]
    if kind == "alt":
        return kind, [backwards(x) for x in inside]
    return tree if kind == "set" else (kind, backwards(inside), *rest)


class _Nfa:
    """States that read a byte of a set, or move on without reading."""

    def __init__(self) -> None:
        self.reads: list[tuple[frozenset, int] | None] = []
        self.moves: list[list[int]] = []

    def state(self, reads=None, moves=()) -> int:
        self.reads.append(reads)
        self.moves.append(list(moves))
        return len(self.reads) - 1

    def add(self, tree: tuple, then: int) -> int:
        """The state from which ``tree`` leads to ``then``."""
        kind, inside = tree[:2]
        if kind == "set":
            return self.state((inside, then))
        if kind == "alt":
            return self.state(moves=[self.add(x, then) for x in inside])
        if kind == "cat":
            for x in reversed(inside):
                then = self.add(x, then)
            return then
        least, most = tree[2:]
        if most is None:
            again = self.state(moves=[then])
            self.moves[again].append(self.add(inside, again))
            then = again
        else:
            for _ in range(most - least):
                then = self.state(moves=[then, self.add(inside, then)])
        for _ in range(least):
            then = self.add(inside, then)
        return then

    def closure(self, states) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for s in self.moves[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def build(trees: Sequence[tuple], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """(next state by state and byte, accepted patterns as bits) of the least automaton.

    State 1 is the start. With ``anywhere`` a match may begin at any byte.
    """
    nfa = _Nfa()
    ends = [nfa.state() for _ in trees]
    start = nfa.closure([nfa.add(t, e) for t, e in zip(trees, ends)])
    sets = sorted({r[0] for r in nfa.reads if r}, key=sorted)
    alike: dict[tuple, list[int]] = {}
    for byte in range(256):
        alike.setdefault(tuple(byte in s for s in sets), []).append(byte)

    numbers, order, rows = {frozenset(): NO_STATE, start: 1}, [frozenset(), start], []
    for states in order:  # grows as new subsets are met
        row = np.zeros(256, np.int32)
        for group in alike.values():
            to = {nfa.reads[s][1] for s in states if nfa.reads[s] and group[0] in nfa.reads[s][0]}
            to = nfa.closure(to) | (start if anywhere else frozenset())
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
            row[group] = numbers[to]
        rows.append(row)
    accepts = np.array([sum(1 << i for i, e in enumerate(ends) if e in states) for states in order])
    return _least(np.array(rows), accepts)


def _least(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that accept alike and lead to merged states, until nothing changes."""
    _, block = np.unique(accepts, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if finer.max() == block.max():
            break
        block = finer
    # Keep the numbers of the dead state and the start; they may be one if nothing can match.
    number = np.full(len(first), -1)
    number[finer[0]] = 0
    number[finer[1]] = 1 if finer[1] != finer[0] else 0
    rest = np.flatnonzero(number < 0)
    number[rest] = np.arange(len(rest)) + 2
    out = np.zeros((len(rest) + 2, 256), np.int32)
    ends = np.zeros(len(rest) + 2, np.int64)
    out[number] = number[finer[table[first]]]
    ends[number] = accepts[first]
    return out, ends
