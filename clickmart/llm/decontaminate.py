"""Benchmark decontamination by winnowing.

From each sliding window of word k-grams the one with the least hash is kept as a fingerprint.
Texts that share ``window`` words in a row share a whole window of k-grams and so its
fingerprint: a join on fingerprints misses no such span. Each document met this way is then
compared with the items it met, word by word, to extend the hits to all that they share.

An item shorter than a window counts as a whole. Such items, too short for the guarantee, are
looked up by the hash of all their words against every run of as many words.

Defined cases: null texts have no words; items without words or id never occur; items with
equal text each count; repeated rows are judged alike and rows without id are never hit; an
empty table on either side is fine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text import kept
from clickmart.llm.word_arrays import ALNUM, LOWER, find_words, hash_spans, mixed, slices

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
GRAM = 5


def _run_hashes(words: np.ndarray, text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, start) of all runs of k words within a text."""
    n = max(len(words) - k + 1, 0)
    h = np.full(n, k, np.uint64)
    for i in range(k):
        h = mixed(h * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    start = np.flatnonzero(text[:n] == text[k - 1:k - 1 + n])
    return h[start], start


def winnow(words: np.ndarray, text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of the fingerprints of texts given as word hashes and text numbers."""
    k = min(GRAM, window)
    hashes, start = _run_hashes(words, text, k)
    width = window - k + 1
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, width).argmin(axis=1) + np.arange(len(hashes) - width + 1)
    whole = text[start[:len(least)]] == text[start[width - 1:]]
    least = np.unique(least[whole])
    return hashes[least], text[start[least]]


def _fingerprint_batches(window: int, short: list[int], item: bool):
    """Batches of (id, text) to (id, n_words, fingerprints)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for first, end, data, bounds in slices(texts):
                data = LOWER[data]
                starts, ends, text = find_words(data, bounds, ALNUM)
                words, counts = hash_spans(data, starts, ends), np.bincount(text, minlength=end - first)
                found = [winnow(words, text, window)]
                for k in short:
                    hashes, start = _run_hashes(words, text, k)
                    # An item of k words is looked up as a whole, so only that run stands for it.
                    own = counts[text[start]] == k if item else slice(None)
                    found.append((hashes[own], text[start][own]))
                hashes, owner = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, owner = hashes[new], owner[new]
                at = np.searchsorted(owner, np.arange(end - first + 1)).astype(np.int32)
                prints = pa.ListArray.from_arrays(pa.array(at), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, end - first), pa.array(counts.astype(np.int64)), prints],
                    names=["id", "n_words", "prints"])

    return run


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def shared_words(document: list[bytes], items: list[list[bytes]], window: int) -> tuple[int, list[int]]:
    """How many document words lie in item windows, and which items have one that occurs."""
    windows: dict[tuple, set[int]] = {}
    for number, words in enumerate(items):
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(number)
    hit, found = np.zeros(len(document) + 1, np.int64), set()
    for size in {len(w) for w in windows}:
        for i in range(len(document) - size + 1):
            if owners := windows.get(tuple(document[i:i + size])):
                found |= owners
                hit[i] += 1
                hit[i + size] -= 1
    return int((np.cumsum(hit) > 0).sum()), sorted(found)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    A word is hit if it lies in ``window`` consecutive words of an item. A document is
    contaminated if a twentieth of its words or more are hit. ``items_sha256`` is taken over the
    sorted, comma-joined ids of the items found.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    schema = "id string, n_words long, prints array<long>"
    item_prints = kept(items.mapInArrow(_fingerprint_batches(window, list(range(1, window)), True), schema),
                       "decontaminate-items")
    lengths = item_prints.where((F.col("n_words") > 0) & (F.col("n_words") < window)).select("n_words").distinct()
    short = sorted(r["n_words"] for r in lengths.collect())  # fewer than window values

    schema = f"id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, prints array<long>"
    doc_prints = docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(
        _fingerprint_batches(window, short, False), schema)
    doc_prints = kept(doc_prints, "decontaminate-documents")
    known = item_prints.select(F.col("id").alias("item"), F.explode("prints").alias("print"))
    met = doc_prints.select("id", F.explode("prints").alias("print")).join(kept(known, "decontaminate-known"), "print")
    met = met.groupBy("id", "item").agg(F.count(F.lit(1)).alias("n"))
    met = met.join(items.select(F.col("id").alias("item"), F.col("text").alias("item_text")), "item")
    met = met.groupBy("id").agg(F.collect_set(F.struct("item", "item_text")).alias("items"))
    met = kept(met.withColumnRenamed("id", "met_id"), "decontaminate-met")

    @F.pandas_udf("n_hit long, n_items long, items_sha256 string")
    def extend(texts: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, met_items in zip(texts, items):
            hit, found = shared_words(_words(text), [_words(x["item_text"]) for x in met_items], window)
            names = sorted({met_items[i]["item"] for i in found})
            rows.append((hit, len(names), sha256(",".join(names).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_hit", "n_items", "items_sha256"])

    hits = docs.select("doc_id", "text").join(met, F.col("doc_id") == F.col("met_id"))
    hits = hits.select(F.col("doc_id").alias("hit_id"), extend("text", "items").alias("x"))
    hits = kept(hits.groupBy("hit_id").agg(F.max("x").alias("x")), "decontaminate-hits")
    out = doc_prints.join(hits, F.col("id") == F.col("hit_id"), "left")
    n_hit = F.coalesce("x.n_hit", F.lit(0).cast("long"))
    return out.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.coalesce("x.n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("x.items_sha256", F.lit(sha256(b"").hexdigest())).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """The documents that aren't contaminated; null ids stay."""
    gone = contamination(docs, benchmark, window).where("contaminated").select("doc_id")
    return docs.join(kept(gone, "decontaminate-gone"), "doc_id", "left_anti").select(*docs.columns)
