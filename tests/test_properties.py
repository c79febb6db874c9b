"""Property checks: the Spark expressions against plain-Python statements of the same
rules, over generated inputs."""

import datetime as dt
import re
import string
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corvid.operators import logs as log_ops
from corvid.operators import text as text_ops

PUNCT = string.punctuation
SPACES = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0        　"
LETTERS = "abcXYZéÉñÖ¿…—İß0123456789"
UNICODE_SPLIT = re.compile("[" + re.escape(PUNCT) + r"\s]+")
ASCII_SPLIT = re.compile("[" + re.escape(PUNCT) + " \t\n\x0b\x0c\r]+")
RAW_SPLIT = re.compile("[ \t\n\r\x0c]+")

texts = st.lists(st.text(alphabet=PUNCT + SPACES + LETTERS, max_size=60), min_size=1, max_size=8)
settings.register_profile("spark", max_examples=25, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


def expected(rows, pattern, lower=True):
    return Counter((w.lower() if lower else w) for r in rows for w in pattern.split(r) if w)


def counts(df):
    return Counter({r["word"]: r["count"] for r in df.collect()})


@given(texts)
def test_improved_word_rule(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    assert counts(text_ops.word_count(df)) == expected(rows, UNICODE_SPLIT)


@given(texts)
def test_ascii_word_rule(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    assert counts(text_ops.word_count(df, unicode_space=False)) == expected(rows, ASCII_SPLIT)


@given(texts)
def test_raw_tokens(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    assert counts(text_ops.word_count_raw(df)) == expected(rows, RAW_SPLIT, lower=False)


def digits(text):
    return text != "" and set(text) <= set("0123456789")


def parse(line):
    """The fields of a line, found by cutting it at single spaces."""
    pieces = line.split(" ")
    if len(pieces) != 10 or pieces[1:3] != ["-", "-"]:
        return None
    host, _, _, when, zone, method, path, protocol, status, size = pieces
    signed, ended = zone[:1] in ("+", "-") and zone[-1:] == "]", protocol[-1:] == '"'
    version = protocol[:-1].removeprefix("HTTP/").split(".")
    if not (host and path and when[:1] == "[" and signed and digits(zone[1:-1]) and digits(status) and digits(size)):
        return None
    if not (method[:1] == '"' and method[1:].isalpha() and method.isupper() and ended and protocol.startswith("HTTP/")):
        return None
    if len(version) != 2 or not all(len(v) == 1 and digits(v) for v in version):
        return None
    try:
        moment = dt.datetime.strptime(when[1:], "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        moment = None
    return (host, moment, path, int(size))


hosts = st.sampled_from(["h1.example.com", "198.51.100.7", "a-b.example.org", "x"])
days = st.integers(min_value=1, max_value=31).map(lambda d: f"{d:02d}")
months = st.sampled_from(["Jan", "Feb", "May", "Jun", "Sep", "Dec", "feb", "Foo"])
clock = st.tuples(st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)).map(
    lambda t: f"{t[0]:02d}:{t[1]:02d}:{t[2]:02d}")
lines = st.builds(
    lambda h, user, d, m, c, zone, method, path, proto, status, size: (
        f'{h} - {user} [{d}/{m}/2021:{c} {zone}] "{method} {path}{proto}" {status} {size}'),
    hosts, st.sampled_from(["-", "-", "bob"]), days, months, clock, st.sampled_from(["-0400", "+0000", "0400"]),
    st.sampled_from(["GET", "POST", "get"]), st.sampled_from(["/", "/a.gif", "/q?x=1", "/a b"]),
    st.sampled_from([" HTTP/1.0", " HTTP/1.1", "", " HTTP/10"]), st.sampled_from(["200", "304", "40x"]),
    st.sampled_from(["0", "1234", "-", "2000000000", "7\r", "7\n", "7\u2028", "7\u0085", "7 "]),
)


@given(st.lists(lines, min_size=1, max_size=10))
def test_access_log_parser(spark, rows):
    # Made-up access log lines, some deliberately malformed.
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [tuple(r) for r in log_ops.parse_access_log(df).collect()]
    want = [p for p in (parse(r) for r in rows) if p is not None]
    assert sorted(got, key=repr) == sorted(want, key=repr)
