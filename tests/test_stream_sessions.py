"""Visits from a stream equal those of all events at once, for any batches."""

import json

import pytest

from clickmart import fs
from clickmart.plans import analytics, models
from clickmart.streaming.sessions import SessionSink

SCHEMA = ("event_id string, user_key int, product_key int, event_type string, quantity int, amount double, event_ts bigint, "
          "broker_ts timestamp, kafka_partition int, kafka_offset bigint")
MINUTE = 60_000


def event(event_id, minute, user=1, product=1, kind="purchase", amount=2.0):
    return (event_id, user, product, kind, 1, amount, minute if minute is None else int(minute * MINUTE))


# The fourth event joins the visits of the first two; "a" comes again with another time.
EVENTS = [event("a", 0), event("b", 60, product=2), event("c", 60.001 + 30), event("d", 30, product=None, kind="page_view"), event("a", 500),
          event(None, 70), event("e", None), event("f", 5, user=None), event("g", 5, user=2, amount=float("nan")), event("h", -9, user=2, kind="Purchase")]


@pytest.fixture()
def sink(spark, scratch):
    fs.mkdirs(spark, f"{scratch}/checkpoint")
    fs.write_text(spark, f"{scratch}/checkpoint/metadata", json.dumps({"id": "made-up"}))
    return SessionSink(spark, f"{scratch}/sessions", f"{scratch}/checkpoint")


def frame(spark, events, first=0):
    return spark.createDataFrame([(*e, None, 0, first + i) for i, e in enumerate(events)], SCHEMA)


def found(df):
    return sorted((r.user_key, r.session_start, r.session_end, r.events, r.products, r.purchases, r.spend) for r in df.collect())


@pytest.mark.parametrize("size", [1, 4, 10])
def test_batches_do_not_matter(spark, sink, scratch, size):
    assert sink.sessions().count() == 0
    for n, first in enumerate(range(0, len(EVENTS), size)):
        sink(frame(spark, EVENTS[first:first + size], first), n)
        # A batch that is tried again changes nothing.
        sink(frame(spark, EVENTS[first:first + size], first), n)
    firsts = [e for i, e in enumerate(EVENTS) if e[0] and e[0] not in [x[0] for x in EVENTS[:i]]]
    expected = found(analytics.user_sessions(models.fact_events(frame(spark, firsts))))
    assert found(sink.sessions()) == expected
    assert [(r[0], *r[3:]) for r in expected] == [(1, 3, 2, 2, 4.0), (1, 1, 1, 1, 2.0), (2, 2, 1, 1, 0.0)]


def test_the_next_batch_makes_up_for_a_failed_one(spark, sink, monkeypatch):
    with monkeypatch.context() as broken:
        broken.setattr(sink, "update", lambda: None)
        sink(frame(spark, EVENTS[:2]), 0)
    sink(frame(spark, EVENTS[3:4], 3), 1)
    assert [(r[0], *r[3:]) for r in found(sink.sessions())] == [(1, 3, 2, 2, 4.0)]
