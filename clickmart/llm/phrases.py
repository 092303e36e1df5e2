"""Mine collocations: phrases of two or three words that occur together more than their parts suggest.

Every run of one to three words gets a Rabin-Karp fingerprint from prefix polynomials over the
hashes of its words. Tasks count their fingerprints; a shuffle by fingerprint adds the counts up
and keeps the least id of a document in which each occurs. Only frequent phrases are then read
from those documents. Each fingerprint also carries the sum of a second hash over all its
occurrences: unless that is the count times the hash of the phrase found in the text, several
phrases share the fingerprint, and these are counted again by their text.

Texts are worked through in slices that overlap by two words, so long ones need no more memory.
Counts are kept by language, A-Z compare without case, and no phrase crosses a punctuation mark
or line end.

Defined cases: a null text is empty; a null language is ``und``; null and repeated ids are fine,
ids being whole numbers; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.text import kept
from clickmart.llm.word_arrays import LOWER, SLICE_BYTES, find_words, hash_spans, mixed, packed, unpacked

LONGEST = 3
SEPARATORS = [ord(c) for c in ".,;:!?\n\v\f\r"]
IN_WORD = np.ones(256, bool)
IN_WORD[[32, 9, *SEPARATORS]] = False
SEPARATES = np.zeros(256, np.int64)
SEPARATES[SEPARATORS] = 1
BASE = 0x9E3779B97F4A7C15
# Runs counted together before a task sends them on, and text whose runs make one group.
RUNS_AT_ONCE = 2_000_000
GROUP_BYTES = 8 << 20
NO_ID = -(1 << 63)

KINDS = {"marks": np.uint64, "checks": np.uint32, "counts": np.int64, "ids": np.int64}
BLOCK = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("words", pa.int64()), ("size", pa.int64()),
                   *[(name, pa.binary()) for name in KINDS]])
BLOCK_TYPES = "lang string, part long, words long, size long, marks binary, checks binary, counts binary, ids binary"
COUNTED = "lang string, words long, mark long, check long, count long, id long"


def _slices(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(begin, end, new) of slices cut between words; runs that end before ``new`` came earlier."""
    begin = new = 0
    while new < len(data):
        end, gaps = new, ()
        while not len(gaps) and end < len(data):
            end = min(end + SLICE_BYTES, len(data))
            gaps = np.flatnonzero(~IN_WORD[data[new:end]]) if end < len(data) else ()
        end = new + int(gaps[-1]) + 1 if len(gaps) else end
        yield begin, end, new
        starts = find_words(data[begin:end], np.clip(bounds - begin, 0, end - begin), IN_WORD)[0]
        begin, new = begin + int(starts[1 - LONGEST:][0]) if len(starts) else begin, end


def _prefix_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_runs(data: np.ndarray, bounds: np.ndarray, bits: int) -> Iterator[tuple]:
    """(size, marks, checks, texts, first bytes, end bytes) of the runs of one to three words.

    ``data[bounds[i]:bounds[i + 1]]`` is text ``i``. A mark is the fingerprint's first ``bits`` bits.
    """
    for begin, end, new in _slices(data, bounds):
        part = LOWER[data[begin:end]]
        starts, ends, texts = find_words(part, np.clip(bounds - begin, 0, end - begin), IN_WORD)
        if not len(starts):
            continue
        pieces = np.cumsum(SEPARATES[part])[starts] + texts
        hashes = hash_spans(part, starts, ends)
        sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _prefix_powers(BASE, len(hashes)), out=sums[1:])
        back = _prefix_powers(pow(BASE, -1, 1 << 64), len(hashes))
        for size in range(1, LONGEST + 1):
            first = np.arange(max(len(starts) - size + 1, 0))
            first = first[(pieces[first] == pieces[first + size - 1]) & (starts[first + size - 1] + begin >= new)]
            last = first + size - 1
            prints = mixed((sums[last + 1] - sums[first]) * back[first] + np.uint64(size))
            checks = mixed(prints + hashes[last] * np.uint64(size)).astype(np.uint32)
            marks = prints >> np.uint64(64 - bits) << np.uint64(64 - bits)
            yield size, marks, checks, texts[first], starts[first] + begin, ends[last] + begin


def _joined(runs: list[tuple]) -> list[np.ndarray]:
    """The columns of ``runs``, which is emptied so that only one column is held twice at a time."""
    columns = [list(column) for column in zip(*runs)]
    runs.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def _added_up(marks, checks, counts, ids) -> list[np.ndarray]:
    """One entry for each mark, in order: the sums of checks and counts and the least id."""
    order = np.argsort(marks)
    marks = marks[order]
    heads = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1])))
    return [marks[heads], np.add.reduceat(checks[order], heads, dtype=np.uint32),
            np.add.reduceat(counts[order], heads, dtype=np.int64), np.minimum.reduceat(ids[order], heads)]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(language, rows, bytes, bounds): the texts of a batch in one language as one run of bytes."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            texts = rows["text"].cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
            yield lang, rows, data, bounds - bounds[0]


def _counter(parts: int, bits: int):
    """A task's step: counted marks of its texts, cut into ``parts`` ranges of marks."""

    def blocks(lang: str, runs: list, words: int) -> Iterator[pa.RecordBatch]:
        columns = _added_up(*_joined(runs))
        part = ((columns[0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(part)]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            columns_of_part = [c[a:b] for c in columns]
            columns_of_part[0] = np.diff(columns_of_part[0], prepend=np.uint64(0))
            row = dict(zip(KINDS, map(packed, columns_of_part)))
            row |= {"lang": lang, "part": int(part[a]), "words": words if a == 0 else 0, "size": int(b - a)}
            yield pa.RecordBatch.from_pylist([row], BLOCK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, words, held = {}, Counter(), 0
        for lang, rows, data, bounds in _by_language(batches):
            ids = rows["id"].to_numpy()
            for size, marks, checks, texts, _, _ in word_runs(data, bounds, bits):
                if len(marks):
                    runs.setdefault(lang, []).append((marks, checks, np.ones(len(marks), np.int8), ids[texts]))
                words[lang] += len(marks) * (size == 1)
                held += len(marks)
                if held >= RUNS_AT_ONCE:
                    for each in runs:
                        yield from blocks(each, runs[each], words[each])
                    runs, words, held = {}, Counter(), 0
        for each in runs:
            yield from blocks(each, runs[each], words[each])

    return count


def _adder(least: int):
    """A group's step: marks counted ``least`` times in all tasks, after a row with its words."""

    def add_up(key: tuple, blocks: pa.Table) -> pa.Table:
        columns = {name: [] for name in KINDS}
        for row in blocks.select(["size", *KINDS]).to_pylist():
            for name, kind in KINDS.items():
                values = unpacked(row[name], row["size"], kind)
                columns[name].append(np.cumsum(values, dtype=np.uint64) if name == "marks" else values)
        found = _added_up(*[np.concatenate(c) for c in columns.values()])
        often = found[2] >= least
        found = [np.concatenate(([0], c[often].astype(np.int64))) for c in found]
        words = np.zeros(len(found[0]), np.int64)
        words[0] = pc.sum(blocks["words"]).as_py()
        return pa.table([pa.array([key[0].as_py()] * len(words), pa.string()), words, *found],
                        ["lang", "words", "mark", "check", "count", "id"])

    return add_up


def _phrase(data: np.ndarray, start: int, end: int) -> str:
    return b" ".join(data[start:end].tobytes().lower().split()).decode("utf-8", "replace")


def _reader(bits: int):
    """Reads wanted marks in their documents: (lang, mark, phrase, count, whether it alone has the mark)."""
    schema = pa.schema([("lang", pa.string()), ("mark", pa.int64()), ("phrase", pa.string()), ("count", pa.int64()), ("alone", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                lang, _, data, bounds = next(_by_language([batch.slice(row, 1)]))
                wanted = {w["mark"]: w for w in batch["wanted"][row].as_py()}
                asked, found = np.array(list(wanted), np.int64), []
                for _, marks, checks, _, starts, ends in word_runs(data, bounds, bits):
                    marks, first = np.unique(marks.astype(np.int64), return_index=True)
                    hit = np.isin(marks, asked)
                    for mark, i in zip(marks[hit].tolist(), first[hit]):
                        if w := wanted.pop(mark, None):
                            alone = (int(checks[i]) * w["count"] - w["check"]) % (1 << 32) == 0
                            found.append((lang, mark, _phrase(data, starts[i], ends[i]), w["count"], alone))
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema)

    return read


def _recounter(shared: np.ndarray, bits: int):
    """Counts the phrases of the given marks by their text."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("count", pa.int64())])

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, data, bounds in _by_language(batches):
            for _, marks, _, _, starts, ends in word_runs(data, bounds, bits):
                hit = np.flatnonzero(np.isin(marks.astype(np.int64), shared))
                counts = Counter(_phrase(data, starts[i], ends[i]) for i in hit)
                yield pa.RecordBatch.from_pylist([{"lang": lang, "phrase": p, "count": n} for p, n in counts.items()], schema)

    return recount


def frequent_phrases(docs: DataFrame, least: int = 10, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """((lang, phrase, count) of all runs of one to three words, (lang, words) of all languages).

    A run counts if it occurs ``least`` times in its language. Different runs share a mark about
    once in 2**65 pairs; the marks of those that do are the only ones that the driver sees.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    blocks = texts.mapInArrow(_counter(parts, bits), BLOCK_TYPES)
    counted = kept(blocks.groupBy("lang", "part").applyInArrow(_adder(least), COUNTED), "phrases-counted")
    words = counted.groupBy("lang").agg(F.sum("words").alias("words"))

    wanted = counted.where("count > 0").groupBy(F.col("id").alias("in_id"), F.col("lang").alias("in_lang")).agg(
        F.collect_list(F.struct("mark", "check", "count")).alias("wanted"))
    wanted = kept(wanted, "phrases-wanted")
    read = texts.join(wanted, (F.col("id") == F.col("in_id")) & (F.col("lang") == F.col("in_lang"))).select("lang", "text", "wanted")
    read = read.mapInArrow(_reader(bits), "lang string, mark long, phrase string, count long, alone boolean")
    read = kept(read.dropDuplicates(["lang", "mark"]), "phrases-read")
    shared = np.array([r["mark"] for r in read.where("not alone").select("mark").distinct().collect()], np.int64)
    found = read.where("alone").select("lang", "phrase", "count")
    if len(shared):
        again = texts.mapInArrow(_recounter(shared, bits), "lang string, phrase string, count long")
        again = again.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
        # A mark that one language shares may be a single phrase's in another.
        found = found.unionByName(again).dropDuplicates(["lang", "phrase"])
    return kept(found, "phrases-frequent"), words


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, bits: int = 64) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times; its
    score is a million times a * a / (l * r), for the cut where that is lowest. A phrase goes if
    half of its occurrences or more lie in one longer frequent phrase.
    """
    frequent, words = frequent_phrases(docs, least, bits)
    w = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", F.col("count").alias("a"), w.alias("w")).where(F.size("w") > 1)
    cuts = F.transform(F.sequence(F.lit(1), F.size("w") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("w", 1, k), " ").alias("left"), F.array_join(F.slice("w", k + 1, LONGEST), " ").alias("right")))
    cuts = phrases.select("lang", "phrase", "a", F.size("w").alias("size"), F.inline(cuts))
    for side, count in (("left", "l"), ("right", "r")):
        part = frequent.select("lang", F.col("phrase").alias(side), F.col("count").alias(count))
        cuts = cuts.join(part, ["lang", side])
    # Counts fit 12 digits and products 38.
    wide = {c: F.col(c).cast("decimal(12,0)") for c in ("a", "l", "r")}
    score = F.expr("(wide.a * wide.a * 1000000BD) div (wide.l * wide.r)").cast("long")
    cuts = kept(cuts.withColumn("wide", F.struct(*[c.alias(n) for n, c in wide.items()])).withColumn("score", score).drop("wide"), "phrases-cuts")

    inside = F.explode(F.array(F.struct(F.col("left").alias("phrase"), F.col("l").alias("n")), F.struct(F.col("right").alias("phrase"), F.col("r").alias("n"))))
    covered = cuts.where("size = 3").select("lang", "a", inside.alias("part")).where("100 * a >= 50 * part.n")
    covered = covered.select("lang", "part.phrase").distinct()
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("best"))
    best = best.join(covered, ["lang", "phrase"], "left_anti").select("lang", "phrase", "best.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within slices of a language, so that no task ranks all of a large one.
    sliced = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(sliced)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(words.select("lang", F.col("words").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
