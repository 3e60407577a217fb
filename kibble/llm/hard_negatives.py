"""Hard negatives of embedded rows: rows of other labels that score almost as high as the best of the same label."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.operators.keys import dense_ids
from kibble.session import materialize

# Candidates of a block, and anchors that are searched for together.
BLOCK = 4096
ANCHORS = 512
# The curve runs through a grid over the dimensions with the widest spread.
CURVE_DIMENSIONS = 8
CURVE_BITS = 7
# Scores that are compared at once.
CELLS = 1 << 21

FAR = 1 << 62


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each grid cell (row of numbers below ``2**bits``) on a Hilbert curve.
    Successive places are neighbouring cells."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit) & 1 == 1
            turned = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, turned)
            x[i] ^= turned
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros_like(flips)
    for bit in range(bits - 1, -1, -1):
        for row in x ^ flips:
            index = (index << 1) | ((row >> bit) & 1)
    return index


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), at] = values
    return out


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, least, largest, sum and sum of squares in each dimension of one partition."""
    seen: dict[int, list[float]] = {}
    for batch in batches:
        column = batch.column(0)
        width = int(np.diff(column.offsets.to_numpy()).max(initial=0))
        values = _matrix(column, width).astype(float)
        for k, found in enumerate(zip(values.min(axis=0), values.max(axis=0), values.sum(axis=0), (values**2).sum(axis=0))):
            low, high, total, squares, count = seen.get(k, (np.inf, -np.inf, 0.0, 0.0, 0))
            seen[k] = (min(low, found[0]), max(high, found[1]), total + found[2], squares + found[3], count + len(values))
    columns = zip(*[(k, *found) for k, found in seen.items()]) if seen else [[]] * 6
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.float64()] * 4, pa.int64()])],
                          ["dimension", "low", "high", "total", "squares", "rows"])


def _on_curve(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` with ``place``, their number along the curve, and the number of dimensions."""
    spread = rows.select("v").mapInArrow(_spread, "dimension long, low double, high double, total double, squares double, rows long")
    found = spread.groupBy("dimension").agg(F.min("low").alias("low"), F.max("high").alias("high"),
                                            (F.sum("squares") / F.sum("rows") - F.pow(F.sum("total") / F.sum("rows"), F.lit(2))).alias("variance")).collect()
    chosen = sorted(found, key=lambda r: (-r.variance, r.dimension))[:CURVE_DIMENSIONS]
    width = len(found)
    dimensions, low = [r.dimension for r in chosen], np.array([r.low for r in chosen])
    step = np.array([(r.high - r.low) / (1 << CURVE_BITS) or 1 for r in chosen])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((_matrix(batch.column("v"), width)[:, dimensions] - low) / step, 0, (1 << CURVE_BITS) - 1)
            index = hilbert_index(cells, CURVE_BITS) if dimensions else np.zeros(batch.num_rows, np.int64)
            yield pa.record_batch([*batch.columns, pa.array(index)], [*batch.schema.names, "curve"])

    placed = rows.mapInArrow(locate, "id long, label long, v array<long>, asked boolean, curve long")
    return dense_ids(placed, ["curve", "id"], "place"), width


def _exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows; in doubles where these hold all sums exactly."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < 2**53 else a @ b.T


class _Group:
    """Anchors of one row of the group table, and their windows: the lowest and highest score that
    each looks for. ``reached`` holds what the last of its best rows scored so far."""

    def __init__(self, row: dict, width: int):
        self.ids, self.labels = (np.array(row[name], np.int64) for name in ("ids", "labels"))
        self.values = np.array(row["values"], np.int64).reshape(-1, width)
        self.owner, self.least, self.most = (np.array(row[name], np.int64) for name in ("owner", "least", "most"))
        self.reached = np.array(row["reached"], np.int64) if row.get("reached") else np.full(len(self.owner), -FAR)
        self.found = np.zeros((0, 3), np.int64)

    def may_hold(self, low: np.ndarray, high: np.ndarray) -> bool:
        """Whether some window can have a row in a block whose values lie between ``low`` and ``high``."""
        ends = self.values * low, self.values * high
        lower, upper = np.minimum(*ends).sum(axis=1)[self.owner], np.maximum(*ends).sum(axis=1)[self.owner]
        return bool(((upper >= np.maximum(self.least, self.reached)) & (lower <= self.most)).any())

    def search(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, same: bool, most: int) -> None:
        """Add the rows of a block to the ``most`` best (window, score, id) of each window."""
        step = max(1, CELLS // max(1, len(ids)))
        for begin in range(0, len(self.owner), step):
            part = slice(begin, begin + step)
            anchors, back = np.unique(self.owner[part], return_inverse=True)
            scores = _exact_products(self.values[anchors], values)
            usable = ((self.labels[anchors, None] == labels) == same) & (self.ids[anchors, None] != ids)
            hits = usable[back] & (scores[back] >= np.maximum(self.least, self.reached)[part, None]) & (scores[back] <= self.most[part, None])
            window, row = np.nonzero(hits)
            self.found = np.concatenate([self.found, np.stack([window + begin, scores[back[window], row], ids[row]], axis=1)])
        order = np.lexsort((self.found[:, 2], -self.found[:, 1], self.found[:, 0]))
        self.found = self.found[order]
        rank = np.arange(len(order)) - np.searchsorted(self.found[:, 0], self.found[:, 0])
        self.found = self.found[rank < most]
        last = self.found[rank[rank < most] == most - 1]
        self.reached[last[:, 0]] = last[:, 1]


def _search(pairs: DataFrame, groups: DataFrame, blocks: DataFrame, width: int, same: bool, most: int) -> DataFrame:
    """The best rows (group, window, score, id) in the given pairs of groups and blocks, up to
    ``most`` of each window from every task."""
    work = pairs.join(blocks, "block").join(groups, "group").select("group", F.struct("ids", "labels", "values", "owner", "least", "most", "reached").alias("anchors"), "rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _Group] = {}

        def found() -> pa.RecordBatch:
            parts = [np.column_stack([np.full(len(g.found), number), g.found]) for number, g in held.items()]
            table = np.concatenate([np.zeros((0, 4), np.int64), *parts])
            held.clear()
            return pa.record_batch([pa.array(c) for c in table.T], ["group", "window", "score", "id"])

        for batch in batches:
            for i, number in enumerate(batch.column("group").to_pylist()):
                if number not in held:
                    if len(held) == 64:
                        yield found()
                    held[number] = _Group(batch.column("anchors")[i].as_py(), width)
                rows = batch.column("rows")[i].values
                held[number].search(*[rows.field(name).to_numpy() for name in ("id", "label")], _matrix(rows.field("v"), width), same, most)
        yield found()

    return work.mapInArrow(search, "group long, window long, score long, id long")


def _best(groups: DataFrame, blocks: DataFrame, width: int, same: bool, most: int) -> DataFrame:
    """Rows (group, window, rank, score, id): the ``most`` best rows of each window, by falling score, then id.

    Each group first searches the blocks that its own anchors lie in. What they find sets how
    high a row must score at least. A block is read for a group only if the least and largest
    values in its dimensions allow a score that some window still looks for."""
    spark = groups.sparkSession
    own = groups.select("group", F.explode("homes").alias("block"))
    near = materialize(_search(own, groups, blocks, width, same, most), spark, "near_scores")

    order = Window.partitionBy("group", "window").orderBy(F.col("score").desc(), "id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    full = ranked(near).where(F.col("rank") == most).groupBy("group").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("full"))
    reached = F.transform("owner", lambda _, i: F.coalesce(F.col("full")[i.cast("long")], F.lit(-FAR)))
    groups = materialize(groups.drop("reached").join(full, "group", "left").withColumn("reached", reached).drop("full"), spark, "anchor_groups")

    count = groups.agg(F.max("group")).first()[0]
    zones = blocks.select("block", "low", "high").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count).cast("long"))))
    asked = zones.join(groups.select("group", "homes", F.struct("ids", "labels", "values", "owner", "least", "most", "reached").alias("anchors")), "group").where(
        ~F.array_contains("homes", F.col("block"))).select("group", "block", "low", "high", "anchors")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, _Group] = {}
            keep = []
            for i, number in enumerate(batch.column("group").to_pylist()):
                if number not in known:
                    known = {number: _Group(batch.column("anchors")[i].as_py(), width)}
                keep.append(known[number].may_hold(*[batch.column(name)[i].values.to_numpy() for name in ("low", "high")]))
            yield batch.select(["group", "block"]).filter(pa.array(keep, pa.bool_()))

    chosen = materialize(asked.mapInArrow(choose, "group long, block long"), spark, "chosen_blocks")
    return ranked(near.unionByName(_search(chosen, groups, blocks, width, same, most)))


def hard_negatives(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """One row (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each
    hard negative of the rows for which ``anchors`` holds.

    A score is the inner product of two vectors in whole numbers, each component being
    ``floor(scale * x)``. Ties go to the smaller id. The positives of an anchor are the ``positives`` best
    other rows of its label. For each of them, the negatives are the ``negatives`` best rows of
    other labels whose score lies within ``window``, in percent of the positive's.

    All rows are candidates, except those without id, label or vector, or with a NULL or non-finite component.
    Shorter vectors count as if filled up with zeros. Of rows with one id the one with the least label, then vector,
    counts. An anchor without positives, or a positive without rows in its window, gives no row. Other columns are ignored.

    1. Candidates are numbered along a Hilbert curve and written in blocks, each with the least
       and largest value of every dimension. Anchors are grouped in the same order.
    2. The bounds decide which blocks a group of anchors has to read (``_best``), first for
       positives, then for the windows below them."""
    spark = vectors.sparkSession
    value = F.col(vector_column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & value.isNotNull() & finite)
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                       F.transform(value, lambda x: F.floor(x * scale)).alias("v"), F.coalesce(anchors, F.lit(False)).alias("asked"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "asked")).alias("row")).select("id", "row.*")
    placed, width = _on_curve(materialize(rows, spark, "scaled_vectors"))
    placed = materialize(placed.withColumn("block", F.floor(F.col("place") / BLOCK)), spark, "vectors_on_curve")

    held = placed.groupBy("block").agg(F.collect_list(F.struct("id", "label", "v")).alias("rows"))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inside = [_matrix(rows.values.field("v"), width) for rows in batch.column("rows")]
            ends = [pa.array([part.tolist() for part in side], pa.list_(pa.int64())) for side in ([m.min(axis=0) for m in inside], [m.max(axis=0) for m in inside])]
            yield pa.record_batch([*batch.columns, *ends], ["block", "rows", "low", "high"])

    blocks = materialize(held.mapInArrow(bound, "block long, rows array<struct<id:long,label:long,v:array<long>>>, low array<long>, high array<long>"), spark, "candidate_blocks")

    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    asked = dense_ids(placed.where("asked").select("id", "label", padded.alias("v"), "block", F.col("place").alias("along")), ["along"], "number")
    asked = asked.withColumn("group", F.floor(F.col("number") / ANCHORS))
    groups = asked.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("number", "id", "label", "v", "block"))).alias("rows")).select(
        "group", F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"), F.flatten("rows.v").alias("values"), F.array_distinct("rows.block").alias("homes"))
    every = groups.withColumn("owner", F.sequence(F.lit(0).cast("long"), F.size("ids").cast("long") - 1))
    every = every.withColumns({"least": F.transform("owner", lambda _: F.lit(-FAR)), "most": F.transform("owner", lambda _: F.lit(FAR)), "reached": F.transform("owner", lambda _: F.lit(-FAR))})
    every = materialize(every, spark, "anchor_groups")

    best = materialize(_best(every, blocks, width, True, positives).withColumnRenamed("window", "owner"), spark, "positives")
    windows = best.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("owner", "rank", "id", "score"))).alias("windows"))
    low, high = (lambda w: F.ceil(w["score"] * window[0] / 100)), (lambda w: F.floor(w["score"] * window[1] / 100))
    below = every.drop("owner", "least", "most", "reached").join(windows, "group").select(
        "*", F.col("windows.owner").alias("owner"), F.transform("windows", low).alias("least"), F.transform("windows", high).alias("most"),
        F.transform("windows", lambda _: F.lit(-FAR)).alias("reached"))
    below = materialize(below, spark, "negative_windows")
    found = _best(below.drop("windows"), blocks, width, False, negatives)
    named = below.select("group", "ids", F.posexplode("windows").alias("window", "positive"))
    return found.join(named, ["group", "window"]).select(
        F.get("ids", F.col("positive.owner").cast("int")).alias("anchor_id"), F.col("positive.id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
