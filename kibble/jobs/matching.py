"""Products that were ordered under an unknown number, found by the most similar catalog title."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.session import materialize
from kibble.sources.tables import read_table

LEAST_SIMILARITY = 0.7
# Titles of either side that one task compares.
BLOCK = (16384, 32768)
# Bits of the bitmap of a title, a multiple of 64.
BITS = 128


def comparable_title(title: Column) -> Column:
    """Lower-case text with single spaces and none at its ends."""
    return F.trim(F.regexp_replace(F.lower(title), "[ \t\r\n]+", " "))


def title_grams(titles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of three consecutive characters of each title as sorted numbers, and where each title's begin."""
    texts = [t.decode(errors="surrogateescape") for t in titles.cast(pa.binary()).to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(lengths - 2, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(lengths) - lengths - (np.cumsum(counts) - counts), counts)
    # A code point has 21 bits.
    grams = points[at] << 42 | points[at + 1] << 21 | points[at + 2] if len(at) else at
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = (np.diff(grams, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0)
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _compare(group: pa.Table, least: float) -> pa.Table:
    """Similar titles among those of the two sides in ``group``.

    Each title has a bitmap of its sequences. A bit that two bitmaps differ in stands for a sequence that only one of
    the titles has, which rules out most pairs; the sequences of the others are counted."""
    titles, right_side = group["title"].combine_chunks(), group["right_side"].to_numpy()
    grams, first = title_grams(titles)
    sizes = np.diff(first)
    kinds, grams = np.unique(grams, return_inverse=True)
    bits = np.zeros((len(titles), BITS), bool)
    bits[np.repeat(np.arange(len(titles)), sizes), kinds[grams] % 1_000_003 % BITS] = True
    bitmaps = np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)

    right = np.flatnonzero(right_side & (sizes > 0))
    right = right[np.argsort(sizes[right], kind="stable")]
    right_sizes, right_bitmaps = sizes[right], bitmaps[:, right]
    # Two titles may have so many sequences apart, for each that they have.
    apart = (1 - least) / (1 + least)
    room, held = (right_sizes * apart + 1e-6).astype(np.float32), np.zeros(len(kinds), bool)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i in np.flatnonzero(~right_side & (sizes > 0)):
        a, b = np.searchsorted(right_sizes, [sizes[i] * least - 1e-6, sizes[i] / least + 1e-6])
        differ = sum(np.bitwise_count(row[a:b] ^ mine) for row, mine in zip(right_bitmaps, bitmaps[:, i]))
        near = right[a + np.flatnonzero(differ <= room[a:b] + np.float32(sizes[i] * apart + 1e-3))]
        if not len(near):
            continue
        begins = np.cumsum(sizes[near]) - sizes[near]
        mine = grams[first[i] : first[i + 1]]
        held[mine] = True
        inside = np.arange(sizes[near].sum()) + np.repeat(first[near] - begins, sizes[near])
        common = np.add.reduceat(held[grams[inside]].astype(np.int64), begins)
        held[mine] = False
        similarity = common / (sizes[i] + sizes[near] - common)
        good = similarity >= least
        found.append((np.full(good.sum(), i), near[good], similarity[good]))
    left, near, similarity = (np.concatenate(x) for x in zip(*found)) if found else (right[:0], right[:0], np.zeros(0))
    return pa.table({"left_title": titles.take(pa.array(left)), "right_title": titles.take(pa.array(near)), "similarity": pa.array(similarity)})


def similar_titles(left: DataFrame, right: DataFrame, least: float = LEAST_SIMILARITY, block: tuple[int, int] = BLOCK) -> DataFrame:
    """Pairs (left_title, right_title, similarity) of distinct titles (column ``title``) that share at
    least ``least`` of the three-character sequences found in either. No such pair is missed.

    Titles of a shop are made of the same few words, so hardly any sequence tells them apart. Both sides are
    therefore dealt into blocks of about ``block`` titles, and each two blocks are compared in one task by bitmaps."""
    parts = [max(1, -(-side.count() // size)) for side, size in zip((left, right), block)]
    of_part = lambda k: F.pmod(F.xxhash64("title"), F.lit(parts[k]))
    every = lambda k: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts[k] - 1).cast("long")))
    sides = (left.select("title", F.lit(False).alias("right_side"), of_part(0).alias("left_part"), every(1).alias("right_part")),
             right.select("title", F.lit(True).alias("right_side"), every(0).alias("left_part"), of_part(1).alias("right_part")))
    return (sides[0].unionByName(sides[1]).where("title IS NOT NULL").groupBy("left_part", "right_part")
            .applyInArrow(lambda group: _compare(group, least), "left_title string, right_title string, similarity double"))


def match_unknown_products(spark: SparkSession, base_dir: str, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Every title ordered under a product number that the catalog lacks, with its number of order
    lines and the catalog page with the most similar title, if one is similar enough."""
    catalog = read_table(spark, base_dir, "catalog_scrape")
    orders = read_table(spark, base_dir, "order_export").where("product_name IS NOT NULL").groupBy("product_id", "product_name").agg(F.count(F.lit(1)).alias("lines"))
    skus = catalog.select(F.col("sku").alias("product_id")).where("product_id IS NOT NULL").distinct()
    unknown = orders.join(skus, "product_id", "left_anti").groupBy("product_name").agg(F.sum("lines").alias("lines")).withColumn("title", comparable_title(F.col("product_name")))
    unknown = materialize(unknown, spark, "unknown_products")
    pages = catalog.where("name IS NOT NULL").groupBy("name").agg(F.min("url").alias("url"))
    pages = materialize(pages.groupBy(comparable_title(F.col("name")).alias("title")).agg(F.min(F.struct("name", "url")).alias("page")), spark, "catalog_titles")
    found = similar_titles(unknown.select("title").distinct(), pages.select("title"), least).join(pages.withColumnRenamed("title", "right_title"), "right_title")
    best = found.groupBy(F.col("left_title").alias("title")).agg(F.min(F.struct((-F.col("similarity")).alias("order"), "page", "similarity")).alias("best"))
    return unknown.join(best, "title", "left").select("product_name", "lines", F.col("best.page.name").alias("catalog_name"), F.col("best.page.url").alias("catalog_url"), "best.similarity")


# The result above in DuckDB SQL, over the tables as views.
_TITLE = "trim(regexp_replace(lower({0}), '[ \\t\\r\\n]+', ' ', 'g'))"
_GRAMS = "list_distinct(list_transform(range(1, greatest(length({0}) - 1, 1)), lambda i: substr({0}, i, 3)))"
MATCH_UNKNOWN_PRODUCTS_SQL = f"""
WITH u AS (SELECT product_name, count(*) AS lines FROM order_export o
           WHERE product_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_scrape c WHERE c.sku = o.product_id) GROUP BY 1),
ug AS (SELECT *, {_GRAMS.format(_TITLE.format('product_name'))} AS g FROM u),
cg AS (SELECT name, min(url) AS url, {_GRAMS.format(_TITLE.format('name'))} AS h FROM catalog_scrape WHERE name IS NOT NULL GROUP BY name),
p AS (SELECT product_name, name, url, len(list_intersect(g, h)) AS common, len(g) + len(h) - len(list_intersect(g, h)) AS either FROM ug, cg),
b AS (SELECT product_name, name, url, common / either AS similarity FROM p WHERE common / nullif(either, 0) >= 0.7
      QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY common / either DESC, name) = 1)
SELECT u.product_name, u.lines, b.name AS catalog_name, b.url AS catalog_url, b.similarity FROM u LEFT JOIN b USING (product_name)"""
