"""Score texts with an n-gram model kept as a trie in compact, memory-mapped levels.

Spark counts the n-grams of all training texts. Level 1 holds the words, ordered by hash; a
word's number is its rank. A node of a further level is a context (its number in the level
before) followed by a word, and has the key ``context * width + word``: the successors of a
context are neighbours, and a search for one is relative to the context's first key. Keys are
Elias-Fano coded; probabilities and back-off weights take one byte each. A level is cut into
ranges of keys, each written by the task that holds it, so no machine sees all of it.

Tasks count the n-grams of their texts and send the sorted counts on in packed blocks, one for
each range. Ranges hold about equally many tokens, which the level before tells; the successors
of a very common context may take several.

Words have add-0.1 probabilities. Longer n-grams are smoothed by absolute discounting: the
probability of a word after a context is its discounted share there, plus the context's
back-off weight times its probability after the next shorter context.

Every n-gram is kept, unless ``min_count`` or ``min_word`` ask that it or its words be seen more
than once. Tokens are words in lower case (A to Z only), then one end of text, which is also the
first context.

Executors open the levels in place, so the model folder must be a mounted, shared file system.

Defined cases: null and empty texts are a single end; words equal but for their case in A to Z
are one; repeated rows count and score alike; without training texts all words are unknown.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.elias_fano import EliasFano
from clickmart.llm.text import discard, kept
from clickmart.llm.word_arrays import LOWER, NOT_BLANK, find_words, hash_spans, packed, slices, unpacked
from clickmart.session import new_work_dir

END = 0  # the key of the end of a text
TOKENS_PER_RANGE = 2_000_000
BYTES_PER_RANGE = 32 << 20  # of text, for the range of words
KEYS_HELD = 2_000_000
COUNTED = "range long, size long, keys binary, counts binary"
STEP = 12 / 255  # a stored byte counts steps of this size below log10(1)


@dataclass(frozen=True)
class Settings:
    order: int = 3
    min_count: int = 1
    min_word: int = 1
    discount: float = 0.75


@dataclass
class Level:
    """Ranges of keys: the first key, the first number and the folder of each.

    ``starts`` has the numbers at which ranges of the next level start, and how many each takes.
    """

    firsts: np.ndarray
    offsets: np.ndarray
    folders: list[str]
    starts: tuple[np.ndarray, np.ndarray]
    size: int
    files: dict[int, tuple[EliasFano, np.ndarray]] = field(default_factory=dict)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number or -1, stored value or 0) of each key; equal keys are searched once."""
        keys, which = np.unique(keys, return_inverse=True)
        numbers, values = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        cuts = np.append(np.searchsorted(keys, self.firsts), len(keys))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                if i not in self.files:
                    self.files[i] = EliasFano(self.folders[i]), np.load(Path(self.folders[i]) / "values.npy", mmap_mode="r")
                index, stored = self.files[i]
                rank = index.find(keys[a:b] - self.firsts[i])
                found = rank >= 0
                numbers[a:b][found] = rank[found] + self.offsets[i]
                values[a:b][found] = stored[rank[found]]
        return numbers[which], values[which]

    def __getstate__(self) -> dict:
        return self.__dict__ | {"files": {}}


@dataclass
class Model:
    settings: Settings
    levels: list[Level]
    n_tokens: int
    n_words: int

    @property
    def width(self) -> int:
        """Keys set aside for each context: 0 for its back-off weight, then the words."""
        return self.n_words + 1


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, text) of all tokens of a run of texts."""
    data = LOWER[data]
    starts, ends, text = find_words(data, bounds, NOT_BLANK)
    keys = (hash_spans(data, starts, ends) >> np.uint64(1)).astype(np.int64)
    counts = np.bincount(text, minlength=len(bounds) - 1)
    return np.insert(np.maximum(keys, 1), np.cumsum(counts), END), np.repeat(np.arange(len(counts)), counts + 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[heads], np.add.reduceat(counts[order], heads)


def _count(texts: DataFrame, keys_of: Callable, firsts: np.ndarray) -> DataFrame:
    """(range, size, keys, counts) over all texts, where ``keys_of(tokens)`` gives the keys in a run of texts.

    Range ``i`` holds the keys from ``firsts[i]`` up to the next one's first.
    """
    schema = pa.schema([("range", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])

    def block(number: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        return {"range": number, "size": len(keys), "keys": packed(np.diff(keys, prepend=0)), "counts": packed(counts)}

    def blocks(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cuts = [0, *np.searchsorted(keys, firsts[1:]).tolist(), len(keys)]
        return pa.RecordBatch.from_pylist([block(i, keys[a:b], counts[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                held.append(np.unique(keys_of(_tokens(data, bounds)[0]), return_counts=True))
                size += len(held[-1][0])
                if size > KEYS_HELD:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                    if size > KEYS_HELD // 2:
                        yield blocks(*held[0])
                        held, size = [], 0
        if size:
            yield blocks(*_summed(*map(np.concatenate, zip(*held))))

    def add_up(key: tuple, found: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([block(key[0].as_py(), *_summed(*map(np.concatenate, zip(*map(_unpacked, found.to_pylist())))))], schema)

    counts = texts.select("text").mapInArrow(run, COUNTED).repartition(len(firsts), "range")
    return kept(counts.groupBy("range").applyInArrow(add_up, COUNTED), "lm-counts")


def _unpacked(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpacked(block["keys"], block["size"], np.int64)), unpacked(block["counts"], block["size"], np.int64)


def _contexts(keys: np.ndarray, counts: np.ndarray, width: int, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(where each context starts, its number, its sums): tokens in all, and those and the words of n-grams to keep."""
    context, word = np.divmod(keys, width)
    heads = np.flatnonzero(np.diff(context, prepend=-1))
    keep = ((word > 0) & (counts >= settings.min_count)).astype(np.int64)
    return heads, context[heads], np.stack([np.add.reduceat(x, heads) for x in (counts, counts * keep, keep)], axis=1)


def _divided(counts: DataFrame, width: int, settings: Settings) -> dict[int, tuple[int, np.ndarray]]:
    """(first range, sums) of the contexts that several ranges share."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, context, sums = _contexts(*_unpacked(row), width, settings)
                at = [0, -1] if len(context) > 1 else [0]
                yield pa.RecordBatch.from_pydict({"range": [row["range"]] * len(at), "context": context[at], "sums": sums[at].tolist()})

    found = counts.mapInArrow(ends, "range long, context long, sums array<long>").collect()
    shared = Counter(r["context"] for r in found)
    divided = {}
    for row in sorted(r for r in found if shared[r["context"]] > 1):
        first, sums = divided.get(row["context"], (row["range"], 0))
        divided[row["context"]] = first, sums + np.array(row["sums"])
    return divided


def _shares(number: int, keys: np.ndarray, counts: np.ndarray, width: int, settings: Settings, divided: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, values, counts) of a range: bytes for the discounted shares and, ahead of each context's, its back-off weight."""
    heads, context, sums = _contexts(keys, counts, width, settings)
    starts_here = np.ones(len(context), bool)
    for i in {0, len(context) - 1}:
        if int(context[i]) in divided:
            first, sums[i] = divided[int(context[i])]
            starts_here[i] = first == number
    total, used = sums[:, 0], sums[:, 1] - settings.discount * sums[:, 2]
    keep = (keys % width > 0) & (counts >= settings.min_count)
    share = (counts - settings.discount) / np.repeat(total, np.diff(heads, append=len(keys)))
    weighted = starts_here & (sums[:, 2] > 0)
    all_keys = np.concatenate((keys[keep], context[weighted] * width))
    order = np.argsort(all_keys, kind="stable")
    share = np.concatenate((share[keep], (1 - used / total)[weighted]))[order]
    steps = np.floor(-np.log10(np.maximum(share, 1e-12)) / STEP + 0.5)
    return all_keys[order], np.minimum(steps, 255).astype(np.uint8), np.concatenate((counts[keep], np.zeros(weighted.sum(), np.int64)))[order]


def _write_level(counts: DataFrame, folder: str, width: int, settings: Settings) -> tuple[Level, int]:
    """Store the counted keys in order, a file for each range, and the number of tokens; ``width`` is 0 for words.

    The counts are discarded.
    """
    divided = _divided(counts, width, settings) if width else {}
    per_range = TOKENS_PER_RANGE

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, values = _unpacked(row)
                tokens, values = values, values.astype(np.uint64)
                if width:
                    keys, values, tokens = _shares(row["range"], keys, tokens, width, settings, divided)
                if not len(keys):
                    continue
                path = Path(folder) / uuid.uuid4().hex  # a repeated task leaves the first one's file unused
                path.mkdir(parents=True)
                EliasFano.write(path, keys - keys[0])
                np.save(path / "values.npy", values)
                ranges = np.diff(np.cumsum(tokens) // per_range, prepend=0)
                ranges[0] = max(ranges[0], 1)
                starts = np.flatnonzero(ranges)
                yield pa.RecordBatch.from_pydict({
                    "first": keys[:1], "n": [len(keys)], "folder": [str(path)], "tokens": [int(tokens.sum())],
                    "starts": [starts.tolist()], "ranges": [ranges[starts].tolist()]})

    written = "first long, n long, folder string, tokens long, starts array<long>, ranges array<long>"
    files = sorted(counts.mapInArrow(write, written).collect())
    discard(counts)
    sizes = np.array([f["n"] for f in files], np.int64)
    offsets = np.cumsum(sizes) - sizes
    starts = [np.array(f["starts"]) + offset for f, offset in zip(files, offsets)], [np.array(f["ranges"]) for f in files]
    starts = tuple(np.concatenate([np.empty(0, np.int64), *x]) for x in starts)
    return Level(np.array([f["first"] for f in files], np.int64), offsets, [f["folder"] for f in files], starts, int(sizes.sum())), sum(f["tokens"] for f in files)


def _firsts(level: Level, width: int) -> np.ndarray:
    """The first key of each range of the level after ``level``."""
    context, ranges = level.starts
    piece = np.arange(ranges.sum()) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    return np.repeat(context, ranges) * width + piece * width // np.repeat(ranges, ranges)


def _walk(tokens: np.ndarray, model: Model, weights: bool = False) -> tuple[np.ndarray, Iterator[tuple]]:
    """Word counts, and for each further level the keys of the tokens' contexts (-1: none), those of
    the tokens in them (-1: can't be there), and the values stored for the tokens (-1: none).

    With ``weights`` the values of the contexts precede those of the tokens. The last level is
    the one that the model doesn't have yet, without values.
    """
    number, count = model.levels[0].find(np.append(tokens, END))
    word, end = number[:-1] + 1, number[-1] + 1
    common = np.where(count[:-1] >= model.settings.min_word, word, 0)

    def levels() -> Iterator[tuple]:
        context = np.concatenate(([end], common[:-1])) - 1
        for level in [*model.levels[1:], None]:
            has = context >= 0
            first = np.where(has, context * model.width, -1)
            keys = np.where(has & (common > 0), first + common, -1)
            if level is None:
                yield first, keys, None
                return
            found, values = level.find(np.concatenate((first, keys)) if weights else keys)
            yield first, keys, np.where(found >= 0, values, -1)
            # This token's n-gram is the next one's context, unless a text ends here.
            node = np.where(tokens != END, found[-len(tokens):], -1)
            context = np.concatenate(([-1], node[:-1]))

    return count[:-1], levels()


def train(texts: DataFrame, settings: Settings = Settings(), folder: str | None = None) -> Model:
    """Build the model of all ``texts`` (text) below ``folder``, a mounted folder all machines share."""
    folder = folder or new_work_dir(texts.sparkSession, "language-model")
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    if "://" in folder:
        raise ValueError(f"the model needs a folder that executors can map into memory, not {folder}")
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BYTES_PER_RANGE + 1
    words = _count(texts, lambda tokens: tokens, np.arange(ranges) * (((1 << 63) - 1) // ranges))
    level, n_tokens = _write_level(words, f"{folder}/1", 0, settings)
    model = Model(settings, [level], n_tokens, level.size)
    while len(model.levels) < settings.order and model.n_words:
        def keys_of(tokens: np.ndarray, model: Model = model) -> np.ndarray:
            *_, (first, keys, _) = _walk(tokens, model)[1]
            keys = np.maximum(first, keys)  # a rare word only counts for its context
            return keys[keys >= 0]

        counts = _count(texts, keys_of, _firsts(model.levels[-1], model.width))
        level, _ = _write_level(counts, f"{folder}/{len(model.levels) + 1}", model.width, settings)
        model = Model(settings, [*model.levels, level], model.n_tokens, model.n_words)
    return model


def score_tokens(tokens: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(count, log10 of the word's own probability, log10 of its probability in context)."""
    count, levels = _walk(tokens, model, weights=True)
    alone = (count + 0.1) / (model.n_tokens + 0.1 * (model.n_words + 1))
    chance = alone
    for _, (_, _, values) in zip(model.levels[1:], levels):
        weight, share = np.split(10.0 ** (-STEP * values), 2)
        weight_stored, seen = np.split(values >= 0, 2)
        chance = np.where(seen, share, 0.0) + np.where(weight_stored, weight, 1.0) * chance
    return count, np.log10(alone), np.log10(chance)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (words alone) and score (in context), both log10."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, bounds in slices(batch.column(1)):
                tokens, text = _tokens(data, bounds)
                count, alone, chance = score_tokens(tokens, model)
                sums = [np.bincount(text, x) for x in (count > 0, alone, chance)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.bincount(text)), pa.array(sums[0].astype(np.int64)),
                     pa.array(sums[1]), pa.array(sums[2])], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")
