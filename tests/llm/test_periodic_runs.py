"""Periodic runs against a search over all periods."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kibble.llm.periodic_runs import collapse_runs, describe_runs, runs_of


def runs_by_search(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period and stop + period - start >= least:
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((s, n, p) for (s, n), p in found.items())


words = st.lists(st.integers(0, 2), max_size=40)


@given(words, words, st.integers(1, 5), st.sampled_from([2, 5, 12]))
@settings(max_examples=300, deadline=None)
def test_runs_match_search_over_all_periods(head, part, times, least):
    letters = head + part * times
    assert sorted(map(tuple, runs_of(np.array(letters, np.int64), least).tolist())) == runs_by_search(letters, least)


def test_texts_match_plain_python(spark):
    # Texts made up for this test: repeated parts, white space of all kinds, very long and empty ones.
    chorus = "la la di da "
    texts = [None, "", " \n", "one", chorus * 5, "\x0bA a\x0c" * 9, "Intro " + chorus * 4 + "end " + "x y z " * 30 + "x", "é ß " * 12,
             " ".join(str(i % 997) for i in range(40_000)), "so " * 11, "so " * 12, chorus * 5]
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in enumerate(texts)], "doc_id long, text string, collapsed_text string, runs int")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in describe_runs(docs).collect()}
    for i, text in enumerate(texts):
        split = re.findall("[^\x20\x09-\x0D]+", text or "")
        if len(split) < 1000:
            expected = runs_by_search(split, 12)
        else:
            expected = [(0, 40_000, 997)]
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        rest = " ".join(w for k, w in enumerate(split) if k not in dropped)
        assert [tuple(r) for r in got[i].runs] == sorted(expected, key=lambda r: (r[0], r[2]))
        assert (got[i].n_words, got[i].collapsed, got[i].collapsed_text) == (len(split), rest, "mine")
        best = min(expected, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (digests[i].n_runs, digests[i].start, digests[i].length, digests[i].period) == (len(expected), *best)
        assert digests[i].exponent_milli == (1000 * best[1] // best[2] if expected else None)
        assert digests[i].collapsed_sha256 == hashlib.sha256(rest.encode()).hexdigest()


def test_empty_table(spark):
    assert describe_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
