"""Scalar expressions: taxonomy, prices, keyed draws."""

import math

import pytest
import xxhash
from pyspark.sql import functions as F

from kibble.functions.draws import poisson_thresholds, uniform, weighted_index
from kibble.functions.text import classify_keywords, clean_price

# Made-up breadcrumbs that probe case, priority, word boundaries and missing values.
CLASSIFY_CASES = [
    (None, "other"), ("", "other"), ("Dog > DRY FOOD", "food"), ("Fish > Food", "food"),
    ("Dog > Dental Treats", "treats"), ("Bird > Feeders", "bowls & feeding"), ("Farm Animal > Feed", "food"),
    ("Farm Animal > Deals", "farm animal"), ("Cat > Seafood", "other"), ("Dog > Bed", "other"),
    ("Cat > Flea-Control", "health"), ("dog_food", "other"), ("éfood", "other"), ("food2", "other"),
    ("Reptile / Habitat  ", "cages & enclosures"), ("FARM  ANIMAL", "other"),
]


def test_classify_keywords_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLASSIFY_CASES], "b string")
    got = [r.c for r in df.select(classify_keywords("b").alias("c")).collect()]
    assert got == [c for _, c in CLASSIFY_CASES]


# Made-up price texts in the shapes a scraped page shows.
PRICE_CASES = [
    ("$12.99", 12.99), ("$1,299.00", 1299.0), ("$ 8.49", 8.49), ("12,99", 1299.0), ("2 for $9.00", 29.0),
    ("-$5.00", 5.0), ("$10.99 - $20.99", None), ("Was $1.20\nNow $1.00", None), ("N/A", None), ("", None),
    (None, None),
]


def test_clean_price_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICE_CASES], "p string")
    got = [r.v for r in df.select(clean_price("p").alias("v")).collect()]
    assert got == [v for _, v in PRICE_CASES]


def _python_uniform(seed: int, stream: str, key: int) -> float:
    # Spark's xxhash64 folds its arguments left to right, each hashed with the previous
    # result as seed; longs are hashed as 8 little-endian bytes, strings as UTF-8.
    h = 42
    h = xxhash.xxh64_intdigest(seed.to_bytes(8, "little", signed=True), seed=h)
    h = xxhash.xxh64_intdigest(stream.encode(), seed=h)
    h = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed=h)
    return (h >> 11) / 2.0**53


def test_uniform_matches_brute_force(spark):
    df = spark.range(0, 200).select(F.col("id"), uniform(7, "qty", "id").alias("u"))
    for r in df.collect():
        assert r.u == pytest.approx(_python_uniform(7, "qty", r.id), abs=0)
        assert 0.0 <= r.u < 1.0


def test_uniform_differs_by_seed_and_stream(spark):
    df = spark.range(0, 50).select(uniform(1, "a", "id").alias("a"), uniform(2, "a", "id").alias("b"),
                                   uniform(1, "b", "id").alias("c"))
    rows = df.collect()
    assert sum(r.a == r.b for r in rows) == 0
    assert sum(r.a == r.c for r in rows) == 0


def test_weighted_index_cut_points(spark):
    df = spark.createDataFrame([(0.0,), (0.399999,), (0.4,), (0.5,), (0.8999,), (0.9,), (0.999999,)], "u double")
    got = [r.i for r in df.select(weighted_index(F.col("u"), [0.4, 0.1, 0.4, 0.1]).alias("i")).collect()]
    assert got == [0, 0, 1, 2, 2, 3, 3]


def test_poisson_thresholds_are_the_cdf():
    cuts = poisson_thresholds(2.5)
    assert cuts[0] == pytest.approx(math.exp(-2.5))
    assert cuts[1] == pytest.approx(math.exp(-2.5) * 3.5)
    assert cuts[-1] >= 1 - 2.0**-50


def test_keywords_may_overlap(spark):
    taxonomy = [("food", ["food"]), ("bowl", ["food bowl"]), ("fish food", ["fish food"]), ("fish", ["fish"])]
    cases = {"Fish food": "food", "fish food bowl": "food", "fish": "fish", "fishfood bowl": "other", "seafood": "other"}
    df = spark.createDataFrame([(t,) for t in cases], "b string")
    assert [r.c for r in df.select(classify_keywords("b", taxonomy).alias("c")).collect()] == list(cases.values())
    late = [("bowl", ["food bowl"]), ("fish food", ["fish food"])]
    assert df.select(classify_keywords("b", late).alias("c")).collect()[1].c == "bowl"
