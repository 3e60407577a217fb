"""Hard negatives against a search over all rows."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kibble.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def by_search(rows, every):
    usable = {}
    for i, v, label, _ in sorted((r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, ([math.floor(256 * x) for x in v], label))
    out = []
    for a in usable:
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(usable[a][0], v)) for i, (v, _) in usable.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if usable[i][1] == usable[a][1]][:5]:
            low = [i for i in best if usable[i][1] != usable[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(low, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with ties, unusable rows and one frequent label."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 5))
    made = [(i, (centres[i % 12] + 0.2 * random.normal(size=5)).round(2).tolist(), int(random.choice([1, 1, 2, 3])), "mine") for i in range(700)]
    made += [(1000 + i, made[i][1], 2, "copy") for i in range(40)]
    return made + [(2000, None, 1, ""), (2010, [1.0, None, 0.0, 0.0, 0.0], 1, ""), (2020, [math.nan] * 5, 1, ""), (2030, [math.inf] * 5, 2, ""),
                   (2040, [0.5] * 5, None, ""), (None, [0.5] * 5, 1, ""), (2050, [0.0] * 5, 1, ""), (2060, [0.5, 0.5], 7, ""), (2070, [], 2, "")]


@pytest.mark.parametrize("block, anchors", [(4096, 512), (32, 16)])
def test_matches_search_over_all_rows(spark, monkeypatch, rows, block, anchors):
    monkeypatch.setattr(h, "BLOCK", block)
    monkeypatch.setattr(h, "ANCHORS", anchors)
    vectors = spark.createDataFrame(rows + rows[:3], SCHEMA).repartition(3)
    got = h.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_search(rows, 10)


def test_distant_blocks_are_not_read():
    group = h._Group({"ids": [1], "labels": [0], "values": [10, 0], "owner": [0], "least": [50], "most": [90]}, 2)
    assert group.may_hold(np.array([5, -9]), np.array([6, 9]))
    assert not group.may_hold(np.array([-9, -9]), np.array([4, 9]))
    assert not group.may_hold(np.array([10, -9]), np.array([12, 9]))


def test_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = h.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_empty_tables(spark):
    assert h.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert h.hard_negatives(spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA), F.lit(False)).count() == 0
