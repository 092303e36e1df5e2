"""Find secrets in texts with one automaton for all rules.

The rules' patterns are compiled into a single table of transitions. One pass over a text's
bytes tells where a match of any rule ends; the rule's own reversed and forward tables then
give its start and its full length. Per rule, matches are leftmost, longest and don't overlap.

This finds what a regular-expression search would, for rules whose match can't begin inside
an unfinished match of the same rule and end before it does; a keyword followed by a run of
characters is of this kind.

Defined cases: null and empty texts have no secrets; repeated rows are scanned alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.automaton import backwards, build, parse


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose group ``part`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    least: int = 0
    part: int = 0
    ignore_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]+", 40),
)


def _rows(table: np.ndarray, accepts: np.ndarray) -> list:
    """The start row; a row holds the next row for each byte and, last, what it accepts."""
    rows = [[None] * 257 for _ in table]
    for row, to, accepted in zip(rows, table.tolist(), accepts.tolist()):
        row[:256] = [rows[t] for t in to]
        row[256] = accepted
    return rows[1]


class Scanner:
    """Compiled rules; the tables travel to the workers, their linked rows are made there."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        trees = [parse(r.pattern, r.ignore_case) for r in rules]
        self.rules = rules
        self.table = build(trees, anywhere=True)
        self.own = [(build([t], anywhere=False), build([backwards(t)], anywhere=False)) for t in trees]
        self.start = None

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule number) in bytes, by start and then by rule."""
        if self.start is None:
            self.start = _rows(*self.table)
            self.exact = [re.compile(r.pattern.encode(), re.IGNORECASE if r.ignore_case else 0) for r in self.rules]
        row, found, free = self.start, [], [0] * len(self.rules)
        for i, byte in enumerate(data):
            row = row[byte]
            if row[256]:
                for number, rule in enumerate(self.rules):
                    if row[256] >> number & 1 and i >= free[number]:
                        span = self._span(data, i, free[number], number)
                        if span:
                            free[number] = span[1]
                            match = self.exact[number].fullmatch(data, *span)
                            if match and len(match[rule.part]) >= rule.least:
                                found.append((*span, number))
        return sorted(found, key=lambda x: (x[0], x[2]))

    def _span(self, data: bytes, last: int, free: int, number: int) -> tuple[int, int] | None:
        """The leftmost match that ends with byte ``last`` and starts at ``free`` or later, at its longest."""
        (table, accepts), (reverse, reverse_accepts) = self.own[number]
        state, start = 1, None
        for i in range(last, free - 1, -1):
            state = reverse[state, data[i]]
            if not state:
                break
            if reverse_accepts[state]:
                start = i
        if start is None:
            return None
        state, end = 1, start
        for i in range(start, len(data)):
            state = table[state, data[i]]
            if not state:
                break
            if accepts[state]:
                end = i + 1
        return start, end

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "exact"} | {"start": None}


def secret_spans(text: str | None, scanner: Scanner) -> list[tuple[int, int, str]]:
    """(start, end, kind) in characters."""
    data = (text or "").encode("utf-8", "replace")
    spans = scanner.scan(data)
    if len(data) != len(text or "") and spans:
        # Characters begin with any byte but 0x80 to 0xBF.
        begins = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
        spans = [(int(begins[a]), int(begins[b]), n) for a, b, n in spans]
    return [(a, b, scanner.rules[n].kind) for a, b, n in spans]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and found, an array of (start, end, kind)."""
    scanner = Scanner(rules)

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(t, scanner)] for t in texts], dtype=object)

    return docs.select("doc_id", scan("text").alias("found"))
