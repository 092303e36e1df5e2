"""Fields and value types of hand-written payloads."""

import datetime as dt

from clickmart.plans.field_profile import field_profile, payload_fields

# Deliberately malformed payloads, made up for the test.
NO_OBJECTS = [None, b"", b" ", b"null", b"[1]", b"{", b"{'a': 1}", b'{"a": NaN}', b'{"a": 1} x', b'{"a": "\xff"}', b"\xef\xbb\xbf{}", b"[" * 100_000]


def test_only_standard_objects_have_fields():
    assert all(payload_fields(value) == {} for value in NO_OBJECTS)
    text = b'{"a": "x", "b": 1, "b2": 1' + b"0" * 5000 + b', "c": 1.0, "d": 1e2, "e": true, "f": null, "g": {"a": 1}, "h": [], "\\u0041 ": -0}'
    assert payload_fields(text) == {"a": "text", "b": "integer", "b2": "integer", "c": "fraction", "d": "fraction", "e": "boolean", "f": "null",
                                    "g": "object", "h": "array", "A ": "integer"}
    assert payload_fields(b'{"a": 1, "a": "x"}') == {"a": "text"}


def test_profile(spark):
    day = [dt.datetime(2026, 3, n) for n in range(1, 5)]
    rows = [(b'{"event_id": "x", "new": 1}', day[1]), (b'{"event_id": "x", "new": 2.5}', day[0]), (b'{"Event_Id": "x", "new": 3}', day[3]), (b"[]", day[2])]
    found = field_profile(spark.createDataFrame(rows, "value binary, broker_ts timestamp").repartition(3)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("Event_Id", "text", False, 1, day[3], day[3]), ("event_id", "text", True, 2, day[0], day[1]),
        ("new", "fraction", False, 1, day[0], day[0]), ("new", "integer", False, 2, day[1], day[3])]
