"""Exact near-duplicate classes of texts by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.llm.components import connected_components
from kibble.llm.textbytes import Texts, Words, binary_column, distinct_within, list_column, mix, shingles, sums_within, texts_of, unused_name
from kibble.session import materialize

# A size band reaches from its lower bound to this many times as much.
BAND_RATIO = 1.5
# Sets and hashes that one tile may hold, where whole sets or only their bitmaps are compared.
# A tile pair is compared in one task.
SET_TILE = (4096, 2_000_000)
BITMAP_TILE = (16384, 16_000_000)
# Parts of sets that are worked on at once.
CELLS = 2_000_000
# Rows that every task can know by a hash.
MOST_CHOSEN = 1 << 22


def _band_bounds() -> np.ndarray:
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, math.ceil(bounds[-1] * BAND_RATIO)))
    return np.array(bounds)


# Smallest set size of each band.
BANDS = _band_bounds()


def _parts(largest: int, percent: int) -> tuple[int, int]:
    """Parts into which the hashes of a band are dealt, and how many of them may be left out.

    Two sets of at most ``largest`` hashes that are ``percent`` similar differ in at most
    ``differing`` hashes, so all other parts are the same in both."""
    differing = 2 * largest * (100 - percent) // (100 + percent)
    spare = math.ceil(differing / 8)
    return differing + 1 + spare, spare


def _band_keys(values: np.ndarray, first: np.ndarray, band: int, parts: int, spare: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of some sets, and the set that each belongs to.

    A part with under two hashes tells little, and unrelated sets share it. Such parts are
    left out while a set has at most ``spare`` of them: of any two linked sets more than
    ``spare`` parts agree, so one that is not left out remains. A set with more of them keeps
    all, and so does its partner if those are the only ones that agree."""
    sets = len(first) - 1
    owner = np.repeat(np.arange(sets), np.diff(first))
    cell = owner * parts + (mix(values + np.uint64(band)) % np.uint64(parts)).astype(np.int64)
    content = np.zeros(sets * parts, np.uint64)
    np.add.at(content, cell, mix(values))
    small = (np.bincount(cell, minlength=sets * parts) < 2).reshape(sets, parts)
    keep = ~small | (small.sum(axis=1) > spare)[:, None]
    salt = mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32))
    keys = mix(content.reshape(sets, parts) + salt)
    return keys[keep], np.nonzero(keep)[0]


def _signed(column: pa.Array, words: int) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts at a time: the hashes of their shingle sets, where each set begins, and its signature."""
    for texts in texts_of(column):
        values, first = distinct_within(*shingles(Words(texts), words))
        sizes = np.diff(first).astype(np.uint64)
        yield texts, values, first, mix(sums_within(mix(values ^ np.uint64(0x5851F42D4C957F2D)), first) + sizes).view(np.int64)


def make_bitmaps(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bitmaps of some sets as bytes, one after another, and where each begins.

    A set of n hashes gets the next power of two from 2n bits on, at least 64. The bit of a hash
    is its remainder by that width, so a wide bitmap can be folded to a narrower one."""
    sizes = np.diff(first)
    widths = np.left_shift(1, np.ceil(np.log2(np.maximum(2 * sizes, 64))).astype(np.int64))
    begins = np.concatenate([[0], np.cumsum(widths)])
    bits = np.zeros(begins[-1], bool)
    bits[np.repeat(begins[:-1], sizes) + (values & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little"), begins // 8


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, signature and bitmap of the shingle set of every text."""
    for batch in batches:
        for texts, values, first, signature in _signed(batch.column("text"), words):
            yield pa.record_batch([batch.column("id")[texts.rows], batch.column("text_key")[texts.rows], pa.array(np.diff(first).astype(np.int64)),
                                   pa.array(signature), binary_column(*make_bitmaps(values, first))],
                                  ["id", "text_key", "n_shingles", "signature", "bitmap"])


def _part_keys(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The part keys of every set (signature, key)."""
    for batch in batches:
        done: set[int] = set()
        for texts, values, first, signature in _signed(batch.column("text"), words):
            sizes = np.diff(first)
            fresh = np.zeros(len(texts), bool)
            for i, s in enumerate(signature.tolist()):  # copies in this batch need no keys of their own
                if sizes[i] and s not in done:
                    done.add(s)
                    fresh[i] = True
            bands = np.searchsorted(BANDS, sizes, side="right") - 1
            for band in np.unique(np.concatenate([bands[fresh], bands[fresh] + 1])):
                # Sets of this band, and smaller ones that a set of this band can be linked with.
                near = (bands == band - 1) & (100 * sizes >= percent * BANDS[band])
                here = np.flatnonzero(fresh & ((bands == band) | near))
                parts, spare = _parts(int(BANDS[band + 1]) - 1, percent)
                for group in np.array_split(here, math.ceil(len(here) * parts / CELLS)) if len(here) else []:
                    inside = np.concatenate([np.arange(first[i], first[i + 1]) for i in group] or [here])
                    starts = np.concatenate([[0], np.cumsum(sizes[group])])
                    found, owner = _band_keys(values[inside], starts, int(band), parts, spare)
                    yield pa.record_batch([pa.array(signature[group[owner]]), pa.array(found.view(np.int64))], ["signature", "key"])


def _read_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The sorted shingle hashes of texts that may have a partner."""
    for batch in batches:
        for texts in texts_of(batch.column("text")):
            values, first = distinct_within(*shingles(Words(texts), words))
            yield pa.record_batch({
                "signature": batch.column("signature")[texts.rows],
                "pairs": batch.column("pairs")[texts.rows],
                "hashes": list_column(values.view(np.int64), first),
            })


class _Bitmaps:
    """Bitmaps in ascending order of set sizes, hence of widths, with one column for each set.

    They are compared a quarter at a time, as the first one rules out most unrelated sets."""

    def __init__(self, bitmaps: list[bytes], sizes: np.ndarray, percent: int):
        self._sizes, self._percent = sizes, percent
        self._words = np.array([len(b) // 8 for b in bitmaps])
        self._first = np.searchsorted(self._words, self._words)
        self._whole = {}
        for words in np.unique(self._words):
            of_width = b"".join(bitmaps[i] for i in np.flatnonzero(self._words == words))
            self._whole[words] = np.ascontiguousarray(np.frombuffer(of_width, np.uint64).reshape(-1, words).T)
        self._quarters = {}

    def _folded(self, words: int, to: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The quarters of all bitmaps of a width, folded to another, and the number of bits in each."""
        if (words, to) not in self._quarters:
            folded = np.bitwise_or.reduce(self._whole[words].reshape(words // to, to, -1), axis=0)
            quarters = np.array_split(folded, min(4, to))
            self._quarters[words, to] = [(q, np.bitwise_count(q).sum(axis=0, dtype=np.int64)) for q in quarters]
        return self._quarters[words, to]

    def allowed(self, i: int, others: np.ndarray) -> np.ndarray:
        """Those ``others``, sets after ``i``, whose overlap with set ``i`` may be large enough for a link."""
        words, column = self._words[i], i - self._first[i]
        mine = [(bits[:, column][:, None], counts[column]) for bits, counts in self._folded(words, words)]
        found = []
        while len(others):
            begin = self._first[others[0]]
            same_width = np.searchsorted(others, np.searchsorted(self._words, self._words[begin], side="right"))
            left, others = others[:same_width], others[same_width:]
            least = -(-self._percent * (self._sizes[i] + self._sizes[left]) // (100 + self._percent))
            # Hashes that only one of the two sets may have.
            room_i, room_other = self._sizes[i] - least, self._sizes[left] - least
            for (bits_i, count_i), (bits, counts) in zip(mine, self._folded(self._words[begin], words)):
                at = left - begin
                near = slice(at[0], at[-1] + 1) if at[-1] - at[0] + 1 == len(at) else at
                common = np.bitwise_count(bits_i & bits[:, near]).sum(axis=0, dtype=np.int64)
                room_i, room_other = room_i - count_i + common, room_other - counts[near] + common
                possible = np.flatnonzero((room_i >= 0) & (room_other >= 0))
                left, room_i, room_other = left[possible], room_i[possible], room_other[possible]
                if not len(left):
                    break
            found.append(left)
        return np.concatenate(found)


def link_sets(sizes: np.ndarray, bitmaps: list[bytes], sides: np.ndarray, percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that join all sets that links of at least ``percent`` join (a spanning forest).

    Where ``sides`` holds two values, only sets of different sides are compared. A bit that only
    one of two bitmaps has stands for a hash that only this set has, so counting such bits bounds
    the overlap from above. Without ``sets``, all pairs that this bound allows are linked. With
    them (sorted and distinct hashes), such pairs are intersected, while they are not joined yet."""
    order = np.argsort(sizes, kind="stable")
    sizes, side = np.asarray(sizes)[order], np.asarray(sides)[order]
    bits = _Bitmaps([bitmaps[i] for i in order], sizes, percent)
    two_sided = len(np.unique(side)) > 1
    root = np.arange(len(order))
    links = []
    for i in range(len(order)):
        stop = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        apart = root[i + 1 : stop] != root[i]
        if two_sided:
            apart &= side[i + 1 : stop] != side[i]
        others = i + 1 + np.flatnonzero(apart)
        if not len(others):
            continue
        for j in bits.allowed(i, others):
            if root[i] == root[j]:
                continue
            if sets is not None:
                a, b = sets[order[i]], sets[order[j]]
                common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                if 100 * common < percent * (len(a) + len(b) - common):
                    continue
            links.append((int(order[i]), int(order[j])))
            root[root == root[j]] = root[i]
    return links


def _link_tiles(group: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) within one pair of tiles, by whole sets if ``group`` has their hashes and by bitmaps alone if not."""
    seen: dict[int, int] = {}
    for row, signature in enumerate(group["signature"].to_pylist()):
        seen.setdefault(signature, row)
    names, rows = list(seen), np.array(list(seen.values()))
    if "hashes" in group.column_names:
        hashes = group["hashes"].combine_chunks()
        values, first = hashes.values.to_numpy().view(np.uint64), hashes.offsets.to_numpy()
        sets = [values[first[r] : first[r + 1]] for r in rows]
        sizes = np.array([len(s) for s in sets])
        data, begins = make_bitmaps(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
        bitmaps = [data[a:b].tobytes() for a, b in zip(begins, begins[1:])]
    else:
        sets, sizes, bitmaps = None, group["n_shingles"].to_numpy()[rows], group["bitmap"].take(rows).to_pylist()
    links = link_sets(sizes, bitmaps, group["tile"].to_numpy()[rows], percent, sets) if len(rows) > 1 else []
    return pa.table({"a": pa.array([names[i] for i, _ in links], pa.int64()), "b": pa.array([names[j] for _, j in links], pa.int64())})


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of ``sets``, which hold their ``pairs`` of tiles and what ``_link_tiles`` compares."""
    others = [c for c in sets.columns if c != "pairs"]
    return (sets.select(*others, F.explode("pairs").alias("p")).select(*others, "p.*")
            .groupBy("block", "low", "high").applyInArrow(lambda group: _link_tiles(group, percent), "a long, b long"))


def _tile_pairs(candidates: DataFrame, percent: int, limits: tuple[int, int]) -> DataFrame:
    """Add ``pairs``: each pair of tiles in which a set is compared.

    Sets that may be linked lie in one ``block``. A block within the ``limits`` of a tile is one tile.
    A larger one is cut into bands of sizes so that links join equal or neighbouring bands,
    and each band by hash into tiles within the limits; then any two tiles of such bands meet."""
    most_sets, most_hashes = limits
    blocks = candidates.groupBy("block").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("held"))
    one = (F.col("sets") <= most_sets) & (F.col("held") <= most_hashes)
    band = F.when(one, 0).otherwise(F.floor(F.log("n_shingles") / math.log(100 / percent + 1e-9)) if percent < 100 else F.col("n_shingles"))
    banded = candidates.join(blocks, "block").withColumn("band", band.cast("long"))
    tiles = F.ceil(F.greatest(F.count(F.lit(1)) / most_sets, F.sum("n_shingles") / most_hashes))
    counts = banded.groupBy("block", "band").agg(tiles.alias("tiles"))
    near = counts.select("block", F.col("band").alias("other"), "tiles", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"))
    near = near.groupBy("block", "band").agg(F.collect_list(F.struct("other", "tiles")).alias("near"),
                                             F.max(F.when(F.col("band") == F.col("other"), F.col("tiles"))).alias("own"))
    mine = F.struct(F.col("band"), F.pmod("signature", F.col("own")).alias("part"))
    others = F.flatten(F.transform("near", lambda n: F.transform(
        F.sequence(F.lit(0).cast("long"), n["tiles"] - 1), lambda part: F.struct(n["other"].alias("band"), part.alias("part")))))
    return (banded.join(near, ["block", "band"]).withColumn("mine", mine)
            .withColumn("pairs", F.transform(others, lambda o: F.struct(
                F.col("block"), F.least("mine", o).alias("low"), F.greatest("mine", o).alias("high"),
                F.xxhash64("mine").alias("tile"))))
            .select(*[c for c in candidates.columns if c != "block"], "pairs"))


def _only_chosen(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``rows`` without those that are not ``chosen``, so that few texts are shuffled to be joined.

    Every task knows the chosen rows by one hash each. Where these are more than ``MOST_CHOSEN``, all rows stay."""
    if chosen.count() > MOST_CHOSEN:
        return rows
    key = F.xxhash64("id", "text_key").alias("row_key")
    return rows.select("*", key).join(F.broadcast(chosen.select(key)), "row_key", "left_semi").select(rows.columns)


def jaccard_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80,
                    bitmap_tile: tuple[int, int] = BITMAP_TILE, set_tile: tuple[int, int] = SET_TILE) -> DataFrame:
    """One row (id, n_shingles, component_id) for each row of ``docs``.

    A text's set holds its distinct runs of ``words`` words, parted by ASCII white space and
    with A-Z in lower case; a shorter text has its whole sequence. Two texts are linked when
    their intersection is at least ``percent`` of their union. ``component_id`` is the
    smallest id reachable by links. No link is lost.

    NULL and empty texts have no shingles and are their own component. Rows that repeat, also
    with the same id, are linked like others; a NULL id counts only where a component has no
    other. Other columns are ignored.

    1. Equal sets become one, named by a 64-bit signature. The hashes of a set are dealt into
       so many parts that linked sets must agree in some part (see ``_parts``), however common
       single shingles are. Sets that share a part may be linked.
    2. Connected sets of such candidates form a block, cut into tiles by size (``_tile_pairs``).
       Long passages that many texts share make large blocks, so only the bitmaps of the sets
       travel to their tiles. What the bitmaps allow to be linked forms new, smaller blocks.
    3. Whole sets travel to the tiles of these, to be compared by exact intersection (``link_sets``).

    ``bitmap_tile`` and ``set_tile`` limit the sets and hashes of a tile, not the result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                       F.xxhash64(F.col(text_column)).alias("text_key"))
    signed = materialize(rows.mapInArrow(lambda batches: _sign(batches, words), "id long, text_key long, n_shingles long, signature long, bitmap binary"), spark, "shingle_sets")

    # Keys are many times more than sets. They go straight into the shuffle, which costs a second look at the texts but no storage.
    keys = rows.select("text").mapInArrow(lambda batches: _part_keys(batches, words, percent), "signature long, key long")
    least = keys.withColumn("least", F.min("signature").over(Window.partitionBy("key")))
    blocks = connected_components(least.where("signature != least").select("signature", "least").distinct())

    classes = signed.where("n_shingles > 0").groupBy("signature").agg(
        F.min(F.struct("id", "text_key")).alias("first"), F.max("n_shingles").alias("n_shingles"), F.min("id").alias("least_id"), F.max("bitmap").alias("bitmap"))
    in_blocks = lambda nodes: classes.join(nodes.select(F.col("node").alias("signature"), F.col("component").alias("block")), "signature")
    similar = _links(_tile_pairs(in_blocks(blocks).select("signature", "n_shingles", "bitmap", "block"), percent, bitmap_tile), percent)
    candidates = in_blocks(connected_components(similar)).select("signature", "n_shingles", "first.*", "block")
    # Written first, as its rows are counted before they are joined.
    chosen = materialize(_tile_pairs(candidates, percent, set_tile).select("id", "text_key", "signature", "pairs"), spark, "candidate_sets").alias("c")
    texts = _only_chosen(rows, chosen).alias("r").join(chosen, F.expr("r.id <=> c.id AND r.text_key = c.text_key")).select("text", "signature", "pairs")
    pair = "struct<block:long,low:struct<band:long,part:long>,high:struct<band:long,part:long>,tile:long>"
    sets = texts.mapInArrow(lambda batches: _read_sets(batches, words), f"signature long, pairs array<{pair}>, hashes array<long>")
    links = _links(sets, percent)
    joined = connected_components(links).withColumnRenamed("node", "signature")

    named = classes.join(joined, "signature", "left").withColumn("component", F.coalesce("component", "signature"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(smallest, "component").select("signature", "component_id")
    filled = signed.where("n_shingles > 0").join(named, "signature").select("id", "n_shingles", "component_id")
    empty = signed.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return filled.unionByName(empty).withColumnRenamed("id", id_column)


def find_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Classes of documents whose three-word shingles are at least 90 % the same."""
    return jaccard_classes(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=90)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest
    ``doc_id``. Rows with one id count as one document: one of them stays, and none if any of their
    texts is a copy of a document with a smaller id. NULL and empty texts, and others without words,
    are no copies of each other and stay."""
    classes = jaccard_classes(docs, words=words, percent=percent)
    dropped = classes.where("doc_id != component_id").select("doc_id").distinct()
    # Rows of one id meet in the join anyway, so numbering them there shuffles no text again.
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    number = unused_name(docs.columns)
    return left.withColumn(number, F.row_number().over(order)).where(f"`{number}` = 1 OR doc_id IS NULL").select(docs.columns)
