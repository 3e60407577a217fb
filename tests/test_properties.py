"""Property checks against plain-Python versions of the same rules."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kibble.config import DEFAULT_CATEGORY, TAXONOMY
from kibble.functions.text import classify_keywords, clean_price
from kibble.operators.assign import random_int
from kibble.operators.keys import index_copies, row_key_columns
from kibble.sources.tables import read_table


def classify_by_hand(text):
    if not text:
        return DEFAULT_CATEGORY
    low = text.lower()
    for name, words in TAXONOMY:
        for w in words:
            # Python's \w is Unicode letters, digits and underscore.
            if re.search(rf"(?<!\w){re.escape(w)}(?!\w)", low):
                return name
    return DEFAULT_CATEGORY


PIECES = ["food", "Feed", "feeder", "FEEDERS", "treats", "toys", "cages", "farm animal", "Farm  Animal",
          "fish", "reptile", "gifts", "potty", "dog", "sea", "é", "_", "-", " > ", "/", " ", "2", "Ü"]
crumbs = st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(crumbs, min_size=1, max_size=40))
def test_classify_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "b string")
    got = [r.c for r in df.select(classify_keywords("b").alias("c")).collect()]
    assert got == [classify_by_hand(t) for t in texts]


def price_by_hand(text):
    if text is None:
        return None
    kept = re.sub(r"[^0-9.]", "", text)
    if not re.fullmatch(r"\d+\.?\d*|\.\d+", kept):
        return None
    return float(kept)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.,$- NA/\nWasNow", max_size=12), min_size=1, max_size=40))
def test_clean_price_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r.v for r in df.select(clean_price("p").alias("v")).collect()]
    assert got == [price_by_hand(t) for t in texts]


def test_identical_rows_draw_independently(spark, odd):
    base = read_table(spark, odd, "order_export")
    repeated = base.groupBy(*base.columns).count().where(F.col("count") > 1)
    assert repeated.count() > 0
    # Made-up load: one row repeated 600 times, as if a single line held much of the table.
    hot = base.limit(1).select(F.explode(F.sequence(F.lit(1), F.lit(600))).alias("_i"), "*").drop("_i")
    keyed = index_copies(hot, list(base.columns))
    keyed_qty = Counter(r.qty_drawn for r in random_int(keyed, "qty_drawn", 1, 5, 1, "hot", row_key_columns()).collect())
    assert set(keyed_qty) == {1, 2, 3, 4, 5}
    assert all(abs(c / 600 - 0.2) < 4 * (0.16 / 600) ** 0.5 for c in keyed_qty.values())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=300), st.integers(1, 9))
def test_dense_ids_number_any_split(spark, values, parts):
    from kibble.operators.keys import dense_ids

    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long").repartition(parts)
    out = sorted(dense_ids(df, ["v", "i"], "rid").collect(), key=lambda r: r.rid)
    assert [r.rid for r in out] == list(range(len(values)))
    assert [(r.v, r.i) for r in out] == sorted((v, i) for i, v in enumerate(values))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-40, max_value=1200), min_size=1, max_size=30))
def test_expand_until_matches_python(spark, offsets_hours):
    from datetime import datetime, timedelta

    from kibble.functions.timeparts import ntz
    from kibble.operators.recurrence import expand_until

    end = datetime(2024, 12, 31)
    starts = [end - timedelta(hours=h * 7) for h in offsets_hours]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(starts)], "k long, datetime timestamp_ntz")
    got = sorted((r.k, r.occurrence, r.datetime) for r in expand_until(df, "datetime", 14, ntz(end)).collect())
    expected = []
    for i, t in enumerate(starts):
        j = 0
        while t + timedelta(days=14 * j) <= end:
            expected.append((i, j, t + timedelta(days=14 * j)))
            j += 1
    assert got == sorted(expected)


def chains_by_hand(dates, period):
    days = sorted(set(dates))
    chains, used = [], set()
    for d in days:
        if d in used:
            continue
        run = [d]
        while run[-1] + period in days:
            run.append(run[-1] + period)
        used.update(run)
        if len(run) >= 2:
            chains.append((run[0], run[-1], len(run)))
    return sorted(chains)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=120), min_size=1, max_size=40))
def test_repeat_chains_match_python(spark, day_numbers):
    from datetime import date, timedelta

    from kibble.operators.recurrence import repeat_chains

    base = date(2024, 1, 1)
    dates = [base + timedelta(days=d) for d in day_numbers]
    df = spark.createDataFrame([(1, "p", d) for d in dates], "c long, p string, d date")
    got = sorted((r.first_date, r.last_date, r.orders) for r in repeat_chains(df, ["c", "p"], "d", 14).collect())
    assert got == chains_by_hand(dates, timedelta(days=14))
