"""Collocations against plain counting over small texts."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from clickmart.llm import phrases
from clickmart.llm.phrases import collocations

RANDOM = np.random.default_rng(5)
SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def made_up(n):
    """Text of few words, so that phrases repeat, with marks, blanks and capitals between them."""
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "! "]
    words = ["the", "The", "quick", "fox", "é", "N°", "a", "b"]
    return "".join(words[int(i) ** 2 % 8] + gaps[int(j)] for i, j in zip(RANDOM.integers(0, 40, n), RANDOM.integers(0, 9, n)))


TEXTS = [None, "", " \t.", "one", "new york city " * 12, "x" * 300, *[made_up(int(n)) for n in RANDOM.integers(1, 200, 40)], made_up(5000)]
ROWS = [(None if i == 7 else i // 2, t, ["en", None, "und", "fr"][i % 4], "x", 1) for i, t in enumerate(TEXTS)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(rows, least, top):
    counts, total = {}, Counter()
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update(" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(f" {p} " in f" {q} " and p != q and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            w = p.split(" ")
            cuts = [(f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, p.encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_equal_plain_counting(spark, monkeypatch, bits):
    # Nine bits make most phrases share a fingerprint, which must change nothing.
    monkeypatch.setattr(phrases, "GROUP_BYTES", 5000)
    found = [tuple(r) for r in collocations(spark.createDataFrame(ROWS, SCHEMA), top=20, bits=bits).collect()]
    expected = plain(ROWS, 10, 20)
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 30


@pytest.mark.parametrize("size", [1, 7, 64, 1000])
def test_slices_find_every_run_once(monkeypatch, size):
    texts = [(t or "").encode() for t in TEXTS]
    bounds = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    runs = lambda: sorted((int(i), int(a), int(b), int(m)) for _, m, _, at, first, end in phrases.word_runs(data, bounds, 64) for i, a, b, m in zip(at, first, end, m))
    whole = runs()
    monkeypatch.setattr(phrases, "SLICE_BYTES", size)
    assert runs() == whole and len(whole) > 5000


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counting_needs_little_memory():
    words = RANDOM.integers(0, 10**6, 1_500_000).astype(str)
    texts = pa.RecordBatch.from_pydict({"id": list(range(100)), "lang": ["en"] * 100, "text": [" ".join(part) for part in np.split(words, 100)]})
    batches = (texts.slice(i, 1) for i in range(100))
    tracemalloc.start()
    try:
        sent = sum(pc.sum(block["size"]).as_py() for block in phrases._counter(8, 64)(batches))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sent > 3_000_000 and peak < 170 << 20
