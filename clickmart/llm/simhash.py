"""SimHash near-duplicates: fingerprints of word shingles, joined on pigeonhole blocks.

A document's fingerprint takes each bit from the majority of its shingles' hashes. Cut into
``blocks`` blocks, two fingerprints at most d bits apart agree on at least ``blocks - d`` of
them, so a join on every such choice of blocks finds all close pairs; their distance is then
verified. The number of blocks follows from the number of fingerprints, so that unrelated ones
seldom meet.

Equal fingerprints are joined as one. Where many different ones share their blocks (thousands
of slightly edited copies), comparing all pairs would grow with the square of the group.
Those fingerprints meet half-way instead: each names all values within d/2 bits of itself,
and two of them are at most d bits apart exactly if they name a common value.

Defined cases: a text without words (null, empty or blank) has fingerprint zero; one shorter
than a shingle is a single shingle; repeated rows link; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.components import components
from clickmart.llm.text import kept

BITS = 64


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The 64-bit fingerprint of one text, as a signed integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.array(hashes[at:at + 4096], ">u8")
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of_batches(text)


def block_masks(n: int, max_distance: int) -> list[int]:
    """Masks of the bits that a close pair may have in common, one for each choice of blocks.

    As many blocks as it takes for each mask to tell ``n`` fingerprints apart.
    """
    blocks = max_distance + 1
    while blocks < BITS and BITS * (blocks - max_distance) // blocks < log2(n + 1) + 2:
        blocks += 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def close_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b) links between distinct values ``f`` whose components are those of all close pairs."""
    masks = [F.lit(_signed(m)) for m in block_masks(prints.count(), max_distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("f").bitwiseAND(m).alias("bits"))
                     for i, m in enumerate(masks)])
    keyed = prints.select("f", F.explode(keys).alias("key")).select("f", "key.*")
    shared = keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = kept(keyed.join(kept(shared, "simhash-shared"), ["mask", "bits"]), "simhash-keys")

    few = keyed.where(F.col("n") <= named_values(max_distance))
    other = few.select("mask", "bits", F.col("f").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # A pair that shares several choices of blocks counts under the first of them only.
    first_mask = F.coalesce(*[F.when(differ.bitwiseAND(m) == 0, i) for i, m in enumerate(masks)])
    pairs = few.drop("n").withColumnRenamed("f", "a").join(other, ["mask", "bits"]).where(F.col("a") < F.col("b"))
    pairs = pairs.where((F.bit_count(differ) <= max_distance) & (first_mask == F.col("mask"))).select("a", "b")

    crowded = keyed.where(F.col("n") > named_values(max_distance)).select("f").distinct()
    return pairs.unionByName(meet_half_way(crowded, max_distance))


def named_values(max_distance: int) -> int:
    """How many values lie within half the distance of a fingerprint."""
    return sum(comb(BITS, k) for k in range(max_distance - max_distance // 2 + 1))


def meet_half_way(prints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints at most ``max_distance`` bits apart through the values they name.

    No more than ``named_values`` fingerprints can name a value, so its group is bounded.
    """
    near, far = max_distance // 2, max_distance - max_distance // 2
    named = prints.select("f", F.col("f").alias("value"), F.lit(-1).alias("bit"))
    for _ in range(far):  # flip ever higher bits; bit 64 stands for no further flip
        named = named.select("f", "value", F.explode(F.sequence(F.least(F.col("bit") + 1, F.lit(BITS)), F.lit(BITS))).alias("bit"))
        flip = F.when(F.col("bit") < BITS, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
        named = named.select("f", F.col("value").bitwiseXOR(flip).alias("value"), "bit")
    close = F.bit_count(F.col("f").bitwiseXOR(F.col("value"))) <= near
    least = F.min(F.when(close, F.col("f"))).over(Window.partitionBy("value"))
    links = named.select(F.col("f").alias("a"), least.alias("b"))
    return links.where(F.col("a") != F.col("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint in hex, component_id (its group's least id)."""
    prints = kept(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("f")), "simhash-prints")
    distinct = kept(prints.groupBy("f").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = components(close_links(distinct.select("f"), max_distance))
    groups = distinct.join(groups, distinct["f"] == groups["node"], "left")
    groups = groups.select("f", "first", F.coalesce("root", "f").alias("root"))
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    found = kept(groups.join(kept(least, "simhash-least"), "root").select(
        F.col("f").alias("value"), "component_id"), "simhash-groups")
    joined = prints.join(found, F.col("f") == F.col("value"))
    return joined.select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without those that resemble one with a lower id; null ids stay."""
    found = near_duplicates(docs, shingle, max_distance)
    gone = kept(found.where("doc_id != component_id").select("doc_id"), "simhash-gone")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
