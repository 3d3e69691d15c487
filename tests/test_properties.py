"""Cleaning expressions against plain-Python brute force on random text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from formshift.functions import clean

WHITESPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0     　"
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZéÖ-.'") + list(WHITESPACE)), max_size=24)
SHARES = st.text(alphabet=st.sampled_from(list("AB c,()%06 ")), max_size=20)
NOTES = st.text(alphabet=st.sampled_from(list("ab .9012x")), max_size=16)
RUNS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_split(name):
    words = (name or "").split()
    if not words:
        return "", "", ""
    if len(words) == 1:
        return words[0], "", ""
    return words[0], " ".join(words[1:-1]), words[-1]


def python_lenient(s):
    if s is None or s == "":
        return None
    out = []
    for item in s.split(","):
        name = item.split("(")[0].strip(" ")
        share = item.split("(")[1].split(")")[0].replace("%", "").strip(" ") if "(" in item else "100"
        out.append(f"{name}>>{share}>>20>>")
    return ",".join(out)


def python_integer(s):
    if s is None or s == "":
        return None
    if "," not in s and "(" not in s:
        return s + ">>100>>0"
    out = []
    for item in s.split(","):
        item = item.strip(" ")
        m = re.fullmatch(r"(.*)\(([0-9]+)\)", item, re.S)
        out.append(f"{m.group(1).strip(' ')}>>{m.group(2)}>>0" if m else item)
    return ", ".join(out)


def python_number(s):
    m = re.search(r"[0-9]+(\.[0-9]+)?", s or "")
    return None if m is None else m.group(0)


def _rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@RUNS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_split_names_matches_python_split(spark, names):
    df = _rows(spark, names)
    first, middle, last = clean.split_names("v")
    got = [(r.f, r.m, r.l) for r in df.select(first.alias("f"), middle.alias("m"), last.alias("l")).collect()]
    assert got == [python_split(n) for n in names]


@RUNS
@given(st.lists(st.one_of(st.none(), SHARES), min_size=1, max_size=20))
def test_share_recoding_matches_the_rules(spark, texts):
    df = _rows(spark, texts)
    got = df.select(clean.recode_shares_lenient("v").alias("a"), clean.recode_shares_integer("v").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(python_lenient(t), python_integer(t)) for t in texts]


@RUNS
@given(st.lists(st.one_of(st.none(), NOTES), min_size=1, max_size=20))
def test_first_number_matches_python_regex(spark, notes):
    df = _rows(spark, notes)
    got = [r.n for r in df.select(clean.extract_number("v", 38, 10).alias("n")).collect()]
    want = [python_number(n) for n in notes]
    assert [None if g is None else float(g) for g in got] == [None if w is None else float(w) for w in want]
