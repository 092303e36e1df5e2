"""Mix sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words of its source up to and including it,
in a shuffled order, divided by the source's target. Taking documents by finish time until
the total budget is spent serves all sources in proportion to their targets. A source whose
target exceeds its size is read again from its start, at most ``max_repeats`` times.

Running totals are taken in two steps, over slots of the order and then within a slot, so no
task sees a whole source however large it is.

Defined cases: a null or blank text has size 0 and is never taken, nor is a source without
words; a null source is a source of its own, ranked last; rows with the same id, or with none,
are separate documents, and those with the same text too are taken equally often; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.text import WORD, kept, n_words

ROWS_PER_SLOT = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(source, source_rank, source_size, target) from (source, source_size).

    Sources in code-point order take the weights in turn. With a level common to all sources,
    a target is ``min(max_repeats * size, level * weight)``; the level makes the targets add
    up to the total size. Ordered by the level at which each source is exhausted, it is the
    largest of the levels that leave the earlier sources exhausted.
    """
    ranked = sizes.withColumn("source_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", F.get(cycle, (F.col("source_rank") - 1) % len(weights)))
    ranked = ranked.withColumn("most", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_rank")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ranked = ranked.withColumn("level", left / onward)
    target = F.least("most", F.max("level").over(everything) * F.col("weight"))
    return ranked.select("source", "source_rank", "source_size", target.alias("target"))


def _finish(epoch: Column) -> Column:
    """Virtual finish time of a document in the given pass over its source, null without a target."""
    return F.try_divide(epoch * F.col("source_size") + F.col("served"), F.col("target"))


def _shuffled(seed: int) -> Column:
    """A document's place in the shuffled order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _queued(docs: DataFrame, weights: Sequence[float], max_repeats: int, seed: int) -> tuple[DataFrame, int]:
    """(the documents in their places with the copies taken of each, the number of slots)."""
    sized = docs.select("doc_id", "source", n_words(F.col("text")).alias("size"), _shuffled(seed).alias("shuffled"))
    sized = kept(sized, "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = kept(sources, "mix-sources")
    totals = sources.agg(F.sum("source_size").alias("words"), F.sum("n").alias("rows")).first()
    budget, slots = totals["words"] or 0, (totals["rows"] or 0) // ROWS_PER_SLOT + 1
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats)

    placed = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    placed = placed.withColumn("slot", F.pmod("shuffled", F.lit(slots))).drop("of")
    placed = kept(placed, "mix-placed")
    earlier = Window.partitionBy("source_rank").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source_rank", "slot").agg(F.sum("size").alias("slot_size"))
    starts = starts.select("source_rank", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source_rank", "slot").orderBy("shuffled", "doc_id", "size")
    served = F.col("start") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    queue = kept(placed.join(starts, ["source_rank", "slot"]).withColumn("served", served), "mix-queue")

    last = _last_taken(queue, budget, slots, max_repeats)
    copies = F.lit(0)
    for epoch in range(max_repeats):
        finish = _finish(F.lit(epoch))
        slot = F.floor(finish * slots)
        in_time = (slot < last["time_slot"]) | (slot == last["time_slot"]) & (
            (finish < last["finish"]) | (finish == last["finish"]) & (F.col("shuffled") <= last["shuffled"]))
        copies = copies + F.when((F.col("size") > 0) & in_time, 1).otherwise(0)
    return queue.withColumn("copies", copies), slots


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken, shuffled."""
    queue, _ = _queued(docs, weights, max_repeats, seed)
    return queue.select("doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), "shuffled")


def _last_taken(queue: DataFrame, budget: int, slots: int, max_repeats: int) -> dict:
    """Where the queue is cut: a slot of finish times, and the last document in it that fits."""
    passes = queue.where("size > 0").withColumn("epoch", F.explode(F.array(*[F.lit(e) for e in range(max_repeats)])))
    passes = passes.withColumn("finish", _finish(F.col("epoch")))
    passes = passes.withColumn("time_slot", F.floor(F.col("finish") * slots))
    spent = passes.groupBy("time_slot").agg(F.sum("size").alias("words"))
    spent = spent.withColumn("after", F.sum("words").over(Window.orderBy("time_slot")))
    cut = spent.where(F.col("after") >= budget).orderBy("time_slot").first()
    none = {"time_slot": -1, "finish": -1.0, "shuffled": 0}
    if cut is None:
        return none
    order = Window.partitionBy("time_slot").orderBy("finish", "shuffled")
    fits = passes.where(F.col("time_slot") == cut["time_slot"]).withColumn("running", F.sum("size").over(order))
    fits = fits.where(F.col("running") <= budget - (cut["after"] - cut["words"]))
    last = fits.orderBy(F.desc("finish"), F.desc("shuffled")).select("finish", "shuffled").first()
    return none | {"time_slot": cut["time_slot"]} | (last.asDict() if last else {})


def apply_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, numbered by ``copy``.

    A source is taken in the order of its places, so the last place taken for the first time,
    the second and so on tells how often to take each document. Only these places are joined to
    the documents. A column named ``copy`` is replaced.
    """
    queue, slots = _queued(docs, weights, max_repeats, seed)
    times = range(1, max_repeats + 1)
    lasts = [F.max(F.when(F.col("copies") >= n, F.struct("slot", "shuffled"))).alias(f"last_{n}") for n in times]
    lasts = kept(queue.where("copies > 0").groupBy(F.col("source").alias("of")).agg(*lasts), "mix-lasts")
    shuffled = _shuffled(seed)
    place = F.struct(F.pmod(shuffled, F.lit(slots)).alias("slot"), shuffled.alias("shuffled"))
    joined = docs.where(F.col("text").rlike(WORD)).select(
        F.struct(*[c for c in docs.columns if c != "copy"]).alias("doc"), "source", place.alias("place"))
    joined = joined.join(lasts, F.col("source").eqNullSafe(F.col("of")))
    copies = sum((F.when(F.col("place") <= F.col(f"last_{n}"), 1).otherwise(0) for n in times), F.lit(0))
    joined = joined.select("doc", copies.alias("copies")).where("copies > 0")
    return joined.select("doc.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
