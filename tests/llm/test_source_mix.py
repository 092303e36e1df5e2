"""The source mix against a plain queue, with sources, ids and texts missing."""

from collections import Counter

from clickmart.llm import source_mix
from clickmart.llm.source_mix import apply_mix, mix_sources

SCHEMA = "doc_id long, text string, source string, copy string, copies int"


def plain_targets(sizes):
    """Share all words by weight; what a source can't take goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, budget = {}, [s for s in names if sizes[s]], sum(sizes.values())
    while left:
        level = budget / sum(weight[s] for s in left)
        full = [s for s in left if level * weight[s] > 3 * sizes[s]] or left
        for s in full:
            target[s] = min(level * weight[s], 3 * sizes[s])
        if full == left:
            break
        budget -= sum(target[s] for s in full)
        left = [s for s in left if s not in full]
    return {s: target.get(s, 0) for s in names}


def test_mix_equals_a_plain_queue(spark):
    # Source "b" has no words, some rows have no id and ids repeat.
    rows = [(None if i % 9 == 4 else i % 300, None if i % 7 == 0 or source == "b" else f"w{i} " * (i % 9), source, "x", 1)
            for i in range(400) for source in ["b" if i % 5 == 0 else ("a", None, "c", "d")[i % 4]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs).collect()
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    targets = plain_targets(sizes)
    assert sorted({(r.source_size, round(r.target, 6)) for r in found}) == sorted({(sizes[s], round(targets[s], 6)) for s in sizes})

    # The places in the order are given; the queue is served one document at a time.
    queue, served = [], Counter()
    for r in sorted(found, key=lambda r: r.shuffled):
        if r.size:
            served[r.source_size, r.target] += r.size
            queue += [((epoch * r.source_size + served[r.source_size, r.target]) / r.target, r.shuffled, r.size) for epoch in range(3)]
    budget, taken = sum(sizes.values()), Counter()
    for _, place, size in sorted(queue):
        budget -= size
        if budget < 0:
            break
        taken[place] += 1
    assert {r.shuffled: r.copies for r in found if r.copies} == dict(taken)
    mixed = apply_mix(docs)
    assert mixed.columns == ["doc_id", "text", "source", "copies", "copy"]
    expected = Counter({r.shuffled: r.copies for r in found})
    assert mixed.count() == sum(expected.values()) and mixed.where("doc_id is null").count() > 0


def test_a_corpus_without_words_gives_an_empty_mix(spark):
    docs = spark.createDataFrame([(1, None, "a", "", 0), (2, " ", None, "", 0)], SCHEMA)
    assert [r.taken for r in mix_sources(docs).collect()] == [0, 0]
    assert apply_mix(docs).count() == 0


def test_documents_stay_in_place(spark, monkeypatch):
    # Too many to be sent to each other, unlike what is known of their sources.
    monkeypatch.setattr(source_mix, "ROWS_PER_SLOT", 500)
    rows = [(i, "some words " * (i % 5), "ab"[i % 3 > 0], "", 0) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12000")
    try:
        mixed = apply_mix(docs)
        found = Counter(r.doc_id for r in mixed.collect())
        assert "SortMergeJoin" not in mixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
