"""Title matches and reorder schedules on small made-up inputs."""

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kibble.jobs.matching import comparable_title, similar_titles
from kibble.jobs.reorders import schedules


def grams(title):
    return {title[i : i + 3] for i in range(len(title) - 2)}


def test_misspelt_titles_are_found(spark):
    left = ["acme salmon treats, 12 oz", "acme salmon treat, 12 oz", "acne salmon treats 12 oz", "ab", "", "aaaa", "dog bed large"]
    right = ["acme salmon treats, 12 oz", "acme salmon treats, 24 oz", "aaa", "dog bed, large", "cat tree", "ab"]
    expected = {(a, b): len(grams(a) & grams(b)) / len(grams(a) | grams(b)) for a, b in itertools.product(left, right) if grams(a) | grams(b)}
    frames = [spark.createDataFrame([(t,) for t in side], "title string") for side in (left, right)]
    for least in (0.5, 0.7, 1.0):
        got = {(r.left_title, r.right_title): r.similarity for r in similar_titles(*frames, least).collect()}
        assert got == {pair: s for pair, s in expected.items() if s >= least}


def test_blocks_do_not_change_matches(spark):
    """Titles made of the same words meet in blocks; no sequence that they share brings them into a join."""
    titles = [f"{a} {b} {c}, {d} oz" for a, b, c, d in itertools.product(("acme", "bobo"), ("dog", "cat"), ("bed", "treats", "toy"), (6, 12, 24))]
    sides = [spark.createDataFrame([(t,) for t in side], "title string") for side in (titles[::3], titles)]
    found = similar_titles(*sides, 0.6)
    assert "Join" not in found._jdf.queryExecution().toString()
    expected = {(a, b) for a, b in itertools.product(titles[::3], titles) if len(grams(a) & grams(b)) >= 0.6 * len(grams(a) | grams(b))}
    for pairs in (found, similar_titles(*sides, 0.6, block=(5, 7))):
        rows = [(r.left_title, r.right_title) for r in pairs.collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_case_and_spaces_do_not_count(spark):
    df = spark.createDataFrame([(" Dog\t BED \n",), (None,)], "t string").select(comparable_title(F.col("t")).alias("t"))
    assert [r.t for r in df.collect()] == ["dog bed", None]


@given(st.sets(st.integers(0, 40), max_size=14))
@settings(max_examples=300, deadline=None)
def test_schedules_match_all_series(days):
    series = {}
    for first, step in itertools.product(days, range(1, 41)):
        if first - step not in days:
            dates = list(itertools.takewhile(days.__contains__, range(first, 200, step)))
            if len(dates) >= 3:
                series[first, step, len(dates)] = set(dates)
    expected = {key for key, dates in series.items() if not any(other[1] < key[1] and dates <= more for other, more in series.items())}
    assert set(schedules(list(days))) == expected


def test_planted_periods_are_found():
    days = [*range(0, 50, 10), *range(3, 150, 30)]
    assert {(0, 10, 5), (3, 30, 5)} <= set(schedules(days))
