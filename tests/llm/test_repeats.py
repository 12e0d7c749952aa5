"""Runs of repeated passages against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsight.llm.repeats import WaveletTree, collapse_repeats, find_runs, repeats_report

DOCS = "doc_id string, text string, runs string, collapsed int"


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


@st.composite
def repetitive(draw):
    words = draw(st.lists(st.integers(0, draw(st.sampled_from([1, 2, 4]))), max_size=120))
    for _ in range(draw(st.integers(0, 3)) if len(words) > 8 else 0):
        start, end = sorted(draw(st.tuples(*[st.integers(0, len(words) - 1)] * 2)))
        period = draw(st.integers(1, max(1, (end - start) // 3)))
        for i in range(start, end):
            words[i] = words[start + (i - start) % period]
    return words


@settings(max_examples=400, deadline=None)
@given(repetitive())
def test_runs_equal_a_search_of_every_period(words):
    got = find_runs(np.array(words, np.int64))
    assert sorted(map(tuple, got.tolist())) == runs_by_hand(words)


def test_successors():
    rng = np.random.default_rng(3)
    values = rng.permutation(70)
    tree = WaveletTree(values)
    low, high = np.sort(rng.integers(0, 71, (2, 300)), axis=0)
    least = rng.integers(0, 71, 300)
    want = [min((v for v in values[a:b] if v >= x), default=-1) for a, b, x in zip(low, high, least)]
    assert tree.successor(low, high, least).tolist() == want


def test_documents(spark):
    rows = [("1", "x a b a b a b\ta b  a c", "", 0), ("1", "x a b a b a b\ta b  a c", "", 0), ("2", None, None, None), ("3", "", "", 1),
            (None, "one one one one one one", "", 1), ("5", "é é " * 50_000, "", 1), ("6", " a a a a a \n", "", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_repeats(docs).collect()), key=str)
    twice = (1, [(1, 9, 2)], "x a b c")
    assert got == sorted([twice, twice, (2, [], ""), (3, [], ""), (None, [(0, 6, 1)], "one"),
                          (5, [(0, 50_000, 1)], "é é"), (6, [], "a a a a a")], key=str)
    assert collapse_repeats(docs.limit(0)).count() == 0


def test_report(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b c b c b c b c b c b c b y " * 2), (2, None)], "doc_id long, text string")
    one, two = sorted(repeats_report(docs).collect())
    runs = [(0, 6, 1), (7, 13, 2), (21, 6, 1), (28, 13, 2)]
    assert one[1:6] == (4, 7, 13, 2, 6500)
    assert one.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a x b c y a x b c y").hexdigest()
    assert two[1:6] == (0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
