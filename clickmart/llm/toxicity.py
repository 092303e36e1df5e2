"""Score toxicity with bags of subword embeddings and a linear softmax, trained jointly.

A word's vector is the mean of the embeddings of its character n-grams and of the word itself,
so a misspelt word is near the one it stands for. Vectors are averaged over passages of a few
words and go through a linear softmax; a text is as toxic as its worst passage, so a few words
count in a long text as much as in a short one.

As the softmax is linear, an n-gram acts through one number, the product of its embedding and
the weights. Both are trained, but passages only need these numbers.

The model learns from at most about ``max_texts`` labelled texts, chosen by a hash of their id,
which come to the Spark driver.

Defined cases: null and empty texts score as a passage without evidence; null labels are not
learned from; without labels of both kinds every text scores the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.word_arrays import ALNUM, LOWER, find_words, slices, word_grams

SIZES = (3, 4, 5, 6)


@dataclass(frozen=True)
class Settings:
    """Size of the model and of its training."""

    max_texts: int = 4_000
    bits: int = 17
    dimensions: int = 8
    passage: int = 8
    steps: int = 150
    rate: float = 0.05
    decay: float = 1e-4
    seed: int = 5


@dataclass(frozen=True)
class Model:
    """What each n-gram bucket adds to the log-odds, and the log-odds without evidence."""

    effect: np.ndarray
    bias: float
    passage: int
    bits: int


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _passages(text: np.ndarray, size: int) -> np.ndarray:
    """The passage of each word: runs of ``size`` words of a text, numbered on."""
    place = np.arange(len(text)) - np.searchsorted(text, text)
    return np.cumsum((place % size == 0)) - 1


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on the texts of ``docs`` whose ids ``labels`` (doc_id, toxic) has.

    Full-batch Adam on the softmax loss of whole texts.
    """
    labels = labels.where("toxic is not null").dropDuplicates(["doc_id"])
    share = min(1.0, settings.max_texts / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = chosen.select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").toArrow().sort_by("doc_id")
    return fit(rows["text"].combine_chunks(), rows["toxic"].to_numpy(), settings)


def fit(texts: pa.Array, toxic: np.ndarray, settings: Settings = Settings()) -> Model:
    size, share = 1 << settings.bits, float(toxic.mean()) if len(toxic) else 0.0
    if share in (0.0, 1.0):
        return Model(np.zeros(size, np.float32), 40.0 * (2 * share - 1), settings.passage, settings.bits)
    # Each distinct word's n-grams are listed once; texts are lists of words.
    known: dict[int, int] = {}
    grams, gram_words, words, owners = [], [], [], []
    for first, _, data, bounds in slices(texts):
        data = LOWER[data]
        starts, ends, text = find_words(data, bounds, ALNUM)
        *parts, (whole, _) = word_grams(data, starts, ends, SIZES, 63)
        distinct, at, which = np.unique(whole, return_index=True, return_inverse=True)
        fresh = np.array([h not in known for h in distinct.tolist()], bool)
        number = np.full(len(starts), -1)
        for i in at[fresh].tolist():
            number[i] = known[int(whole[i])] = len(known)
        for bucket, word in [*parts, (whole, np.arange(len(starts)))]:
            new = number[word] >= 0
            grams.append((bucket[new] >> (63 - settings.bits)).astype(np.int32))
            gram_words.append(number[word[new]].astype(np.int32))
        words.append(np.array([known[h] for h in distinct.tolist()], np.int32)[which])
        owners.append((text + first).astype(np.int32))
    grams, gram_words, words, text = map(np.concatenate, (grams, gram_words, words, owners))
    passage = _passages(text, settings.passage)
    first = np.flatnonzero(np.diff(passage, prepend=-1))
    length, owner = np.diff(np.append(first, len(words))), text[first]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    has_words = owner[starts]
    n_grams = np.bincount(gram_words, minlength=len(known))

    random = np.random.default_rng(settings.seed)
    values = {"embedding": random.normal(0, 0.1, (size, settings.dimensions)), "weights": random.normal(0, 0.5, settings.dimensions),
              "bias": np.array([np.log(share / (1 - share))])}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in values.items()}
    for step in range(1, settings.steps + 1):
        effect = values["embedding"] @ values["weights"]
        by_word = np.bincount(gram_words, effect[grams], len(known)) / n_grams
        by_passage = np.add.reduceat(by_word[words], first) / length * settings.passage
        highest = np.maximum.reduceat(by_passage, starts)
        worst = np.flatnonzero(by_passage == np.repeat(highest, np.diff(np.append(starts, len(owner)))))
        worst = worst[np.unique(owner[worst], return_index=True)[1]]
        error = _chance(highest + values["bias"]) - toxic[has_words]
        error /= len(error)

        weight = np.zeros(len(first))
        weight[worst] = error * settings.passage / length[worst]
        to_word = np.bincount(words, np.repeat(weight, length), len(known)) / n_grams
        to_gram = np.bincount(grams, to_word[gram_words], size)
        slopes = {"embedding": np.outer(to_gram, values["weights"]) + settings.decay * values["embedding"],
                  "weights": to_gram @ values["embedding"], "bias": np.array([error.sum()])}
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            values[name] -= settings.rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return Model((values["embedding"] @ values["weights"]).astype(np.float32), float(values["bias"][0]), settings.passage, settings.bits)


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability that each text is toxic."""
    out = np.full(len(texts), -np.inf)
    for first, _, data, bounds in slices(texts):
        data = LOWER[data]
        starts, ends, text = find_words(data, bounds, ALNUM)
        if not len(starts):
            continue
        total, n = np.zeros(len(starts)), np.zeros(len(starts))
        for bucket, word in word_grams(data, starts, ends, SIZES, model.bits):
            total += np.bincount(word, model.effect[bucket], len(starts))
            n += np.bincount(word, minlength=len(starts))
        passage = _passages(text, model.passage)
        begin = np.flatnonzero(np.diff(passage, prepend=-1))
        mean = np.add.reduceat(total / n, begin) / np.diff(np.append(begin, len(starts)))
        np.maximum.at(out, text[begin] + first, mean * model.passage)
    return _chance(np.where(np.isinf(out), 0.0, out) + model.bias)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score, from 0 to 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_texts(batch.column(1), model))], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
