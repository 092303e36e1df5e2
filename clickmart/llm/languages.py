"""Label the languages of mixed text, word by word.

A word's script narrows the languages it may be in. Its character n-grams then score each of
them, with log-probabilities counted from labelled texts. A Viterbi search over the words finds
the labelling with the best total, where each change of language costs a fixed penalty, so
short borrowings don't split a text and real passages do.

Scores are counted on at most about ``max_training_texts`` labelled texts, chosen by a hash of
their id; the model's size depends on the languages and not on the texts.

Defined cases: null texts and texts without letters are ``und``, with score 0 and no spans;
null labels are not learned from; without any labelled text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.word_arrays import LOWER, NOT_BLANK, find_words, slices, word_grams

SIZES = (1, 2, 3)
BITS = 15
UNKNOWN = "und"
# First code points of ranges of scripts, and the script of each range (0: no letters).
SCRIPTS = ("none", "latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "thai", "georgian",
           "hangul", "kana", "han", "other")
RANGES = (
    (0x00, 0), (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xC0, 1), (0x250, 1), (0x2B0, 0), (0x370, 2), (0x400, 3),
    (0x530, 4), (0x590, 5), (0x600, 6), (0x780, 13), (0x900, 7), (0xE00, 8), (0xE80, 13), (0x10A0, 9), (0x1100, 10),
    (0x1200, 13), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x2C00, 13), (0x2E00, 0), (0x3040, 11), (0x3100, 13),
    (0x3200, 0), (0x3400, 12), (0xA000, 13), (0xAC00, 10), (0xD800, 0), (0xF900, 12), (0xFB00, 13), (0xFE00, 0),
)


def word_scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of each word, the last in the list of those it has (so "latin" gives way)."""
    if not len(starts):
        return np.empty(0, np.int64)
    next_bytes = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.int32)
    a, b, c = next_bytes[:-3], next_bytes[1:-2] & 63, next_bytes[2:-1] & 63
    point = np.where(a < 0x80, a, np.where(a < 0xC0, 0, np.where(a < 0xE0, (a & 31) << 6 | b, (a & 15) << 12 | b << 6 | c)))
    firsts, scripts = np.array(RANGES).T
    script = scripts[np.searchsorted(firsts, point, "right") - 1]
    script[a >= 0xF0] = 0
    return np.maximum.reduceat(script, starts)


@dataclass(frozen=True)
class Model:
    """Scores by n-gram bucket and language, and the languages written in each script."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray
    penalty: float


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, lang) to counts by language, kind ("gram" or "script") and number."""
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        names, lang = langs.dictionary, langs.indices.to_numpy()
        for first, end, data, bounds in slices(batch.column(0)):
            data = LOWER[data]
            starts, ends, text = find_words(data, bounds, NOT_BLANK)
            of = lang[first:end][text]
            counts = np.zeros((len(names), 1 << BITS), np.int64)
            for bucket, word in word_grams(data, starts, ends, SIZES, BITS):
                counts += np.bincount(of[word] << BITS | bucket, minlength=counts.size).reshape(counts.shape)
            scripts = np.bincount(of * len(SCRIPTS) + word_scripts(data, starts), minlength=len(names) * len(SCRIPTS))
            for kind, found in (("gram", counts), ("script", scripts.reshape(len(names), -1))):
                which, number = np.nonzero(found)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(which)), pa.array([kind] * len(which), pa.string()), pa.array(number), pa.array(found[which, number])],
                    names=["lang", "kind", "number", "n"])


def train(labelled: DataFrame, max_training_texts: int = 20_000, penalty: float = 12.0) -> Model:
    """Count n-grams and scripts by language over a sample of (doc_id, text, lang)."""
    labelled = labelled.where("text is not null and lang is not null")
    share = min(1.0, max_training_texts / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = chosen.select("text", "lang").mapInArrow(_count_batches, "lang string, kind string, number long, n long")
    counts = counts.groupBy("lang", "kind", "number").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    lang = counts["lang"].map({name: i for i, name in enumerate(languages)})
    grams, scripts = np.zeros((len(languages), 1 << BITS)), np.zeros((len(languages), len(SCRIPTS)))
    for kind, out in (("gram", grams), ("script", scripts)):
        own = counts["kind"] == kind
        out[lang[own], counts["number"][own]] = counts["n"][own]
    scores = np.log(grams + 0.5) - np.log(grams.sum(1, keepdims=True) + 0.5 * (1 << BITS))
    if len(languages):
        scores -= scores.mean(0)
    # Each letter counts in several n-grams; their scores are not independent.
    scores /= len(SIZES)
    # A language is written in a script that a hundredth of its words or more are in.
    written = scripts >= 0.01 * np.maximum(scripts.sum(1, keepdims=True), 1)
    written[:, ~written.any(0)] = True
    return Model(languages, scores.astype(np.float32), written, penalty)


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, by Viterbi over all texts at once, one word of each a step.

    ``scores`` has a row per word and a column per label; ``counts`` the words of each text.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), "right")
    came, own = np.zeros(scores.shape, np.int16), np.arange(scores.shape[1])
    best = np.zeros((len(counts), scores.shape[1]))
    for step, n in enumerate(active.tolist()):
        rows, now = first[:n] + step, best[:n]
        if step:
            top = now.argmax(1)[:, None]
            switched = np.take_along_axis(now, top, 1) - penalty
            came[rows] = np.where(switched > now, top, own)
            np.maximum(now, switched, out=now)
        now += scores[rows]
    labels, label = np.zeros(len(scores), np.int64), best.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = first[:n] + step
        labels[rows] = label[:n]
        label[:n] = came[rows, label[:n]]
    return labels


def _label_batches(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages)
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                data, n = LOWER[data], end - first
                starts, ends, text = find_words(data, bounds, NOT_BLANK)
                scores = np.zeros((len(starts), len(names)))
                for bucket, word in word_grams(data, starts, ends, SIZES, BITS):
                    for i, by_bucket in enumerate(model.scores):
                        scores[:, i] += np.bincount(word, by_bucket[bucket], len(starts))
                script = word_scripts(data, starts)
                scores[~model.written.T[script]] = -1e6
                scores[script == 0] = 0
                labels = best_labels(scores, np.bincount(text, minlength=n), model.penalty)

                letters = np.where(script > 0, ends - starts, 0)
                shares = np.bincount(text * len(names) + labels, letters, n * len(names)).reshape(n, -1)
                total = shares.sum(1)
                new = np.ones(len(labels), bool)
                new[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
                new = np.flatnonzero(new)
                word = new - np.searchsorted(text, text[new])
                size = np.diff(np.append(new, len(labels)))
                spans = pa.StructArray.from_arrays(
                    [pa.array(word, pa.int32()), pa.array(size, pa.int32()), names.take(pa.array(labels[new]))],
                    names=["first_word", "n_words", "lang"])
                at = np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(2).slice(first, n), names.take(pa.array(shares.argmax(1))),
                     pa.array(shares.max(1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(at), spans)],
                    names=["doc_id", "has_letter", "lang_pred", "score", "spans"])

    return run


def label_languages(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred (the language of most letters), score (their share) and spans of words."""
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", has_letter.alias("has_letter"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<first_word:int,n_words:int,lang:string>>"
    if not model.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast(spans).alias("spans"))
    found = rows.mapInArrow(_label_batches(model), f"doc_id {id_type}, has_letter boolean, lang_pred string, score double, spans {spans}")
    return found.select(
        "doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("has_letter"), F.col("spans")).otherwise(F.array().cast(spans)).alias("spans"))
