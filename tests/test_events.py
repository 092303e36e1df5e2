import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickmart.functions.events import EVENT_COLUMNS, EVENT_SCHEMA, decode_messages, encode_events


def decode_texts(spark, texts):
    df = spark.createDataFrame([(None if t is None else t.encode("utf-8"),) for t in texts], "value binary")
    return [tuple(r) for r in decode_messages(df).collect()]


def test_decode_edge_cases(spark):
    # Payloads below are made up for the test, including deliberately malformed ones.
    rows = decode_texts(spark, [
        '{"event_id":"a","user_key":"7","product_key":1.5,"quantity":3000000000,"amount":"NaN","event_ts":5}',
        '{"event_id":17,"user_key":2}',
        "{'event_id':'sq','user_key':3}",
        '{"event_type":"x","event_type":"y"}',
        '{"Event_Id":"c","user_key":1}',
        '{"event_id":"u","amount":3,"session":{"a":1},"user_agent":"zz"}',
        '{"event_id":" \\u00e9x ","event_type":"Page_View "}',
    ])
    assert rows[0][:5] == ("a", None, None, None, None) and math.isnan(rows[0][5]) and rows[0][6] == 5
    assert rows[1] == ("17", 2, None, None, None, None, None)
    assert rows[2] == ("sq", 3, None, None, None, None, None)
    assert rows[3] == (None, None, None, "y", None, None, None)
    assert rows[4] == (None, 1, None, None, None, None, None)
    assert rows[5] == ("u", None, None, None, None, 3.0, None)
    assert rows[6] == (" éx ", None, None, "Page_View ", None, None, None)


def test_malformed_payloads_give_one_all_null_row(spark):
    junk = [None, "", "not json", '{"event_id":"tr', "{}", "null", "[1, 2]", '[{"event_id":"arr"}]']
    rows = decode_texts(spark, junk)
    assert len(rows) == len(junk)
    assert all(r == (None,) * 7 for r in rows)


text = st.one_of(st.none(), st.text(max_size=12))
ints = st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False))
longs = st.one_of(st.none(), st.integers(-2**63, 2**63 - 1))
event_rows = st.lists(st.tuples(text, ints, ints, text, ints, doubles, longs), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(event_rows)
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back = decode_messages(encode_events(df).select(F.col("payload").alias("value")))
    got = sorted(map(_norm, back.collect()), key=repr)
    want = sorted(map(_norm, df.collect()), key=repr)
    assert got == want


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_encode_writes_nulls_and_seven_fields(spark):
    df = spark.createDataFrame([(None,) * 7], EVENT_SCHEMA)
    payload = encode_events(df).collect()[0]["payload"].decode("utf-8")
    for c in EVENT_COLUMNS:
        assert f'"{c}":null' in payload
