"""Exact classes of near-duplicate vectors by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.components import connected_components
from kibble.llm.textbytes import list_column
from kibble.operators.keys import dense_ids
from kibble.session import materialize

GRID_DIMENSIONS = 6
# Vectors per block; a pair of blocks is joined in one task. Intervals of up to so many
# vectors are compared directly.
BLOCK = 4096
LEAF = 512
# Slack of single-precision products, which only choose the pairs to compute in double.
SLACK = 1e-4


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of usable vectors and their directions in double precision."""
    rows = [(i, v) for i, v in enumerate(column) if v.is_valid and len(v) and v.values.null_count == 0]
    if not rows:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    width = max(len(v) for _, v in rows)
    index = np.array([i for i, _ in rows])
    vectors = np.zeros((len(rows), width))
    for k, (_, v) in enumerate(rows):
        vectors[k, : len(v)] = v.values.to_numpy(zero_copy_only=False)
    largest = np.abs(vectors).max(axis=1)
    usable = np.isfinite(vectors).all(axis=1) & (largest > 0)
    vectors = vectors[usable] / largest[usable, None]
    return index[usable], vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, sum and sum of products of the directions of a partition, by width."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        _, units = _unit(batch.column(0))
        if len(units):
            extended = np.hstack([np.ones((len(units), 1)), units])
            totals[units.shape[1]] = totals.get(units.shape[1], 0) + extended.T @ extended
    if totals:
        yield pa.record_batch({"width": pa.array(list(totals), pa.int32()), "moments": pa.array([m.ravel().tolist() for m in totals.values()])})


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Principal axes of the directions (columns, by falling variance) over all vectors.
    Each task returns one small matrix, whatever its number of rows."""
    parts = vectors.mapInArrow(_moments, "width int, moments array<double>").select("width", F.posexplode("moments"))
    sums: dict[int, np.ndarray] = {}
    for row in parts.groupBy("width", "pos").agg(F.sum("col").alias("total")).collect():
        sums.setdefault(row.width, np.zeros((row.width + 1) ** 2))[row.pos] = row.total
    total = np.zeros((max(sums, default=1) + 1,) * 2)
    for width, found in sums.items():
        total[: width + 1, : width + 1] += found.reshape(width + 1, width + 1)
    count = max(total[0, 0], 1)
    mean = total[0, 1:] / count
    _, axes = np.linalg.eigh(total[1:, 1:] / count - np.outer(mean, mean))
    return axes[:, ::-1]


def _intervals(a: np.ndarray, b: np.ndarray, same: bool, distance: float, offset: tuple[int, int] = (0, 0)) -> Iterator[tuple]:
    """Pairs of sequence intervals that may hold near vectors, halved down to ``LEAF``. A pair is
    skipped if the boxes around its rotated vectors lie farther apart than ``distance``."""
    if not same:
        gap = np.maximum(0, np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)))
        if (gap**2).sum() > distance**2:
            return
    if max(len(a), len(b)) <= LEAF:
        yield offset[0], offset[0] + len(a), offset[1], offset[1] + len(b), same
        return
    halves_a = [(0, len(a))] if len(a) <= LEAF else [(0, len(a) // 2), (len(a) // 2, len(a))]
    halves_b = halves_a if same else [(0, len(b))] if len(b) <= LEAF else [(0, len(b) // 2), (len(b) // 2, len(b))]
    for i, (a0, a1) in enumerate(halves_a):
        for j, (b0, b1) in enumerate(halves_b):
            if not same or i <= j:
                yield from _intervals(a[a0:a1], b[b0:b1], same and i == j, distance, (offset[0] + a0, offset[1] + b0))


def _join_blocks(pair: pa.Table, cosine: float, distance: float) -> pa.Table:
    (ids_a, copies_a, a), (ids_b, copies_b, b) = (
        [np.asarray(pair[f"{name}_{side}"].combine_chunks().flatten()) for name in ("ids", "copies", "units")] for side in "ab")
    a, b, same = a.reshape(len(ids_a), -1), b.reshape(len(ids_b), -1), pair["low"][0] == pair["high"][0]
    found = [np.zeros((0, 4), np.int64)]
    small_a, small_b = a.astype(np.float32), b.astype(np.float32)
    for a0, a1, b0, b1, own in _intervals(a, b, same, distance):
        i, j = np.nonzero(small_a[a0:a1] @ small_b[b0:b1].T >= cosine - SLACK)
        i, j = (i[i < j], j[i < j]) if own else (i, j)
        x, y = i + a0, j + b0
        close = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
        x, y = x[close], y[close]
        found.append(np.stack([ids_a[x], ids_b[y], copies_a[x], copies_b[y]], axis=1))
    return _summary(np.concatenate(found))


def _summary(pairs: np.ndarray) -> pa.Table:
    """For each vector in some links (two ids and their numbers of copies): the copies it is
    linked with here, and the smallest id that these links lead to. That is as much as counting
    and connecting need."""
    nodes, ends = np.unique(pairs[:, :2], return_inverse=True)
    ends = ends.reshape(-1, 2)
    links = np.bincount(ends.ravel(), pairs[:, [3, 2]].ravel(), len(nodes)).astype(np.int64)
    label = np.arange(len(nodes))
    while len(ends):
        least = np.minimum(label[ends[:, 0]], label[ends[:, 1]])
        new = label.copy()
        np.minimum.at(new, ends[:, 0], least)
        np.minimum.at(new, ends[:, 1], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return pa.table({"vector": pa.array(nodes, pa.int64()), "links": pa.array(links), "joined": pa.array(nodes[label], pa.int64())})


def _near_blocks(blocks: DataFrame, distance: float) -> DataFrame:
    """Pairs of blocks whose boxes come within ``distance``, found by the grid cells that a block
    covers in the leading dimension: near blocks cover equal or neighbouring cells."""
    cells = F.sequence(F.floor(F.col("lo")[0] / distance), F.floor(F.col("hi")[0] / distance))
    low = blocks.select(F.col("block").alias("low"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"), F.explode(cells).alias("cell"))
    low = low.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    high = blocks.select(F.col("block").alias("high"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"), F.explode(cells).alias("cell"))
    gap = F.aggregate(F.zip_with(
        F.zip_with("lo_a", "hi_b", lambda x, y: x - y), F.zip_with("lo_b", "hi_a", lambda x, y: x - y),
        lambda x, y: F.greatest(x, y, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x * x)
    return low.join(high, "cell").where("low <= high").where(gap <= distance**2).select("low", "high").distinct()


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row (id, n_links, component_id, kept) for each row of ``vectors``.

    Two vectors are linked when their cosine, in double precision, is at least ``cosine``. All
    links are found. Vectors that are NULL, empty, zero or hold a NULL or non-finite component
    link with nothing. Shorter vectors count as if filled up with zeros. Rows with equal vectors
    are linked; the rows of a repeated id count as one vector each. A NULL id counts only where
    a component has no other. ``kept`` marks the row whose id names its component.

    1. Equal vectors become one, with their number. The rest is rotated to its principal axes
       and sorted by the cells of a grid as wide as the largest distance of linked vectors.
    2. The sequence is cut into blocks. Blocks whose bounding boxes are too far apart are never
       paired. A pair is joined by halving its sequences and skipping distant halves.
    3. A task returns counts and one tie per vector, never its pairs of vectors."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    axes = principal_axes(rows.select("v"))
    distance = float(np.sqrt(2 - 2 * cosine) + SLACK)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                index, units = _unit(part.column("v"))
                turned = units @ axes[: units.shape[1]]
                lists = list_column(turned.ravel(), np.arange(len(index) + 1) * axes.shape[0])
                place = np.full(part.num_rows, -1)
                place[index] = np.arange(len(index))
                yield pa.record_batch({"id": part.column("id"), "unit": lists.take(pa.array(place, mask=place < 0))})

    turned = rows.mapInArrow(rotate, "id long, unit array<double>")
    turned = materialize(turned.withColumn("vector", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))), spark, "vectors")
    usable = turned.where("vector IS NOT NULL")
    classes = usable.groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"), F.first("unit").alias("unit"))
    cells = [F.floor(F.col("unit")[k] / distance) for k in range(min(GRID_DIMENSIONS, axes.shape[0]))]
    placed = dense_ids(classes, [*cells, F.col("vector")], "place")
    placed = materialize(placed.withColumn("block", F.floor(F.col("place") / BLOCK)), spark, "vector_sequence")
    blocks = placed.groupBy("block").agg(F.array(*[F.min(F.col("unit")[k]) for k in range(axes.shape[0])]).alias("lo"),
                                         F.array(*[F.max(F.col("unit")[k]) for k in range(axes.shape[0])]).alias("hi"))
    held = placed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "vector", "copies", "unit"))).alias("rows"))
    held = materialize(held.select("block", "rows.vector", "rows.copies", F.flatten("rows.unit").alias("units")), spark, "vector_blocks")
    found = (_near_blocks(blocks, distance).join(held.toDF("low", "ids_a", "copies_a", "units_a"), "low")
             .join(held.toDF("high", "ids_b", "copies_b", "units_b"), "high").groupBy("low", "high")
             .applyInArrow(lambda pair: _join_blocks(pair, cosine, distance), "vector long, links long, joined long"))
    found = materialize(found, spark, "vector_links")

    joined = connected_components(found.select("vector", "joined")).withColumnRenamed("node", "vector")
    named = (placed.select("vector", "copies", "least_id").join(found.groupBy("vector").agg(F.sum("links").alias("links")), "vector", "left")
             .join(joined, "vector", "left").withColumn("component", F.coalesce("component", "vector")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = usable.join(named, "vector").select("id", "n_links", "component_id")
    alone = turned.where("vector IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_column)


def find_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and classes of all embeddings with a cosine of at least 0.95."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
