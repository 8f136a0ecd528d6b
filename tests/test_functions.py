"""Column functions: UTF-8 repair, tokens, JSON typing and batch keys."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brute import NAME as NAME_FIELDS
from brute import RATING as RATING_FIELDS
from brute import parse
from tidepool.functions import batch_start, parse_payload, payload_fails, space_tokens, utf8_text
from tidepool.schemas import NAME, RATING


def java_split(s):
    """String.split(" ") on the JVM: trailing empty tokens dropped, "" gives [""]."""
    if s is None:
        return []
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TOKEN_CASES = ["a  a", " a", "", "a \n", "a ", " ", "   ", "a\tb  c  ", None, "x y\r", "  a b  ", "é é ", "日本 語"]


def test_tokens_follow_jvm_split(spark):
    df = spark.createDataFrame([(t,) for t in TOKEN_CASES], "t string")
    got = [r.w for r in df.select(space_tokens("t").alias("w")).collect()]
    assert got == [java_split(t) for t in TOKEN_CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\n\r.é", max_size=12), min_size=1, max_size=40))
def test_tokens_property(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = [r.w for r in df.select(space_tokens("t").alias("w")).collect()]
    assert got == [java_split(t) for t in lines]


def test_utf8_repair_matches_replacement_decoding(spark):
    rnd = random.Random(5)
    pieces = [b"a", b" ", b"\xc3\xa9", b"\xe2\x82\xac", b"\xf0\x9f\x98\x80", b"\xff", b"\xc3", b"\xe2\x82",
              b"\xf0\x9f", b"\x80", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf4\x90\x80\x80", b"\xe0\x80\x80"]
    vals = [b"".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 8))) for _ in range(2000)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    got = [r.s for r in df.select(utf8_text("v").alias("s")).collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in vals]


# Payloads and their typed (id, year, rating, duration); None marks an invalid record.
PAYLOADS = [
    # Texts that close the list or object they are parsed in.
    ('{"id":1}],"x":[{}', None),
    ('{"id":1,"year":2001}],"__payloads":[{"id":2,"year":2002}', None),
    ('{"id":4}],"__end":1} junk', None),
    ('{"__mark":"a"},{"id":1},{"__mark":"a"}],"x":[{}', None),
    ('{"id":1}],"__payloads":[{"__mark":"a"},{"id":2},{"__mark":"a"}],"x":[{}', None),
    ('{"id":1,"__mark":[2]}', (1, None, None, None)),
    ('{"id":1} x', None),
    ('{"id":1}{"id":2}', None),
    ('{"id":1},{"id":2}', None),
    ('{"id":1}}', None),
    ('{"id":1,"year":2020}]', None),
    ('{"id":5,"rating":"NaN"}', None),
    ('{"id":5,"rating":"Infinity"}', None),
    ('{"id":5,"rating":NaN}', None),
    ('{"id":5,"rating":-INF}', None),
    ('{"id":3}', (3, None, None, None)),
    ('{"id":4,"year":2020,"extra":true}', (4, 2020, None, None)),
    ("{'id':10,'year':2019}", (10, 2019, None, None)),
    ('{"id":5,"year":"2020","rating":2}', None),
    ('{"id":6,"year":2020.5}', None),
    ('{"id":3000000000,"year":2019}', None),
    ('{"ID":7,"Year":2020}', (None, None, None, None)),
    ('[{"id":8,"year":2020}]', None),
    ('{"id":9,"year":2020', None),
    ("not json", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("null", None),
    ("{}", (None, None, None, None)),
    ('  {"id":1,"year":2021}\r\n', (1, 2021, None, None)),
    ('{"id":1,"rating":2,"duration":-5}', (1, None, 2.0, -5)),
    ('{"id":1,"year":null}', (1, None, None, None)),
    ('{"id":"1"}', None),
    ('{"id":1,"rating":"5.0"}', None),
    ('{"id":2147483647,"year":-2147483648}', (2147483647, -2147483648, None, None)),
    ('{"id":1,"nested":{"a":[1,{"b":"�"}]}}', (1, None, None, None)),
]


def test_rating_payloads_whole_record(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAYLOADS], "t string")
    rows = df.select(parse_payload("t", RATING).alias("j"), payload_fails("t", RATING).alias("bad")).collect()
    for (payload, want), row in zip(PAYLOADS, rows):
        got = None if row.j is None else (row.j.id, row.j.year, row.j.rating, row.j.duration)
        assert got == (want if want is not None else None), payload
        assert row.bad == (want is None), payload


def test_partial_records_keep_good_fields(spark):
    df = spark.createDataFrame([('{"id":5,"year":"2020","rating":2}',)], "t string")
    row = df.select(parse_payload("t", RATING, whole_record=False).alias("j")).first()
    assert (row.j.id, row.j.year, row.j.rating) == (5, None, 2.0)


@pytest.mark.parametrize(
    "payload,want",
    [
        ('{"id":1,"name":7089}', (1, "7089")),
        ('{"id":1,"name":["Irri"]}', (1, '["Irri"]')),
        ('{"id":1,"name":"  Jos\\u00e9 "}', (1, "  José ")),
        ('{"id":"1","name":"x"}', None),
        ('{"id":1,"name":"x"}],"x":[{}', None),
        ('{"id":1}],"__payloads":[{"id":2,"name":"y"}', None),
        ('{"id":4,"name":"x"}],"__end":1} junk', None),
        ('{"id":1,"name":null}', (1, None)),
        ('{ "id" : 2 , "name" : "a b" }', (2, "a b")),
    ],
)
def test_name_payloads(spark, payload, want):
    row = spark.createDataFrame([(payload,)], "t string").select(parse_payload("t", NAME).alias("j")).first()
    assert (None if row.j is None else (row.j.id, row.j.name)) == want


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.builds(
                lambda i, y, r, q: "{" + ",".join(x for x in [i, y, r] if x) + "}" if not q else
                ("{" + ",".join(x for x in [i, y, r] if x) + "}").replace('"', "'"),
                st.sampled_from(['"id":1', '"id":-7', '"id":"3"', '"id":1.5', '"id":99999999999', "", '"id":null']),
                st.sampled_from(['"year":2020', '"year":"x"', "", '"Year":1', '"year":[1]']),
                st.sampled_from(['"rating":2', '"rating":2.5e1', '"rating":true', "", '"rating":{"a":1}']),
                st.booleans(),
            ),
            st.sampled_from(["[]", "{", "}", "1", '"s"', " {} ", "{,}", '{"id":1,}']),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_rating_parse_property(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "t string")
    rows = df.select(parse_payload("t", RATING).alias("j")).collect()
    for p, row in zip(payloads, rows):
        want = parse(p, RATING_FIELDS)
        got = None if row.j is None else {k: row.j[k] for k in RATING_FIELDS}
        assert got == want, p


def test_name_parse_matches_model(spark):
    payloads = ['{"id":1,"name":{"a":[1,true,null]}}', '{"id":2,"name":"x\\ty"}', "{'id':3,'name':'q\"q'}"]
    rows = spark.createDataFrame([(p,) for p in payloads], "t string").select(parse_payload("t", NAME).alias("j")).collect()
    for p, row in zip(payloads, rows):
        assert {"id": row.j.id, "name": row.j.name} == parse(p, NAME_FIELDS), p


def test_batch_start_floors_before_epoch(spark):
    stamps = [dt.datetime(1969, 12, 31, 23, 59, 59, 999000), dt.datetime(2026, 3, 2, 1, 35, 4, 999999),
              dt.datetime(2026, 3, 2, 1, 35, 5)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    got = [r.b for r in df.select(batch_start("ts").alias("b")).collect()]
    assert got == [dt.datetime(1969, 12, 31, 23, 59, 55), dt.datetime(2026, 3, 2, 1, 35, 0),
                   dt.datetime(2026, 3, 2, 1, 35, 5)]
