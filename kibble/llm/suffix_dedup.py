"""Removal of long passages that occur more than once in a corpus, by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.suffix_array import suffix_array
from kibble.llm.textbytes import CHUNK_BYTES, SpanHasher, Texts, texts_of, unused_name
from kibble.session import materialize

WINDOW = 200
# Bytes of an anchor. A window's anchor is its run of so many bytes with the smallest hash.
ANCHOR = 64
# Contexts of one anchor that are sorted together, and bytes per suffix array.
GROUP = 1024
BLOCK_BYTES = 1 << 14
# Neighbouring windows that are compared at once between parts of a large group.
STRIDE = 16


def _leftmost_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys, from running minima within blocks."""
    count = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def contexts(texts: Texts) -> tuple[np.ndarray, ...]:
    """All windows of some texts, gathered by anchor: (text, anchor hash, context hash, begin,
    length, place of the anchor in the context). Windows that start side by side and share an anchor form one context, the bytes
    from the first one's start to the last one's end. Equal windows have the same anchor at the
    same place, so a window can only be repeated in a context of an equal anchor."""
    data, offsets = texts.data, texts.offsets
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hasher = SpanHasher(data)
    places = np.arange(len(data) - ANCHOR + 1)
    anchors = hasher(places, places + ANCHOR)
    least = _leftmost_least((anchors & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64), WINDOW - ANCHOR + 1)
    starts = np.arange(len(least))
    text = np.searchsorted(offsets, starts, side="right") - 1
    valid = starts + WINDOW <= offsets[text + 1]
    starts, text, anchor = starts[valid], text[valid], (least[valid] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    begin, end = starts[first], starts[last] + WINDOW
    return (text[first], anchors[anchor[first]].view(np.int64), hasher(begin, end).view(np.int64), begin - offsets[text[first]], end - begin,
            anchor[first] - begin)


def _slices(texts: Texts, size: int) -> Iterator[tuple[int, Texts]]:
    """Some texts as they are, or one long text in slices of ``size`` windows, with the place where
    each begins. Neighbouring slices overlap, so that every window lies in exactly one."""
    if len(texts) > 1 or len(texts.data) < size + WINDOW:
        yield 0, texts
        return
    for start in range(0, len(texts.data) - WINDOW + 1, size):
        data = texts.data[start : start + size + WINDOW - 1]
        yield start, Texts(texts.first_row, data, np.array([0, len(data)]))


def _list_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in texts_of(batch.column("text")):
            for start, part in _slices(texts, CHUNK_BYTES):
                text, anchor, context, begin, length, at = contexts(part)
                rows = pa.array(text + part.first_row)
                yield pa.record_batch({
                    "id": batch.column("id").take(rows), "text_key": batch.column("text_key").take(rows), "anchor": pa.array(anchor),
                    "context": pa.array(context), "begin": pa.array(begin + start), "length": pa.array(length.astype(np.int32)),
                    "at": pa.array(at.astype(np.int32))})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted contexts of each text."""
    for batch in batches:
        for row in range(batch.num_rows):
            text, wanted = batch.column("text")[row].as_py().encode(), pa.RecordBatch.from_struct_array(batch.column("wanted").slice(row, 1).flatten())
            begins = wanted.column("begin").to_pylist()
            found = [text[b : b + n] for b, n in zip(begins, wanted.column("length").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch.column("text_key")[row], len(found)), *wanted.columns, pa.array(found, pa.binary())], ["text_key", *wanted.schema.names, "bytes"])


def repeated_starts(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, SpanHasher]:
    """(first, piece, offset, repeated, hasher) of every window of some byte strings, from one suffix
    array over all of them. Suffixes that begin with equal windows are neighbours in it. ``first``
    has the start of each piece in the hashed bytes."""
    sizes = np.array([len(p) for p in pieces])
    first = np.cumsum(sizes + 1) - sizes - 1
    joined = np.frombuffer(b"\0".join(pieces), np.uint8)
    letters = joined.astype(np.int64) + 1
    letters[first[1:] - 1] = 0
    order = suffix_array(letters)
    piece = np.searchsorted(first, order, side="right") - 1
    whole = order + WINDOW <= (first + sizes)[piece]
    order, piece = order[whole], piece[whole]
    hasher = SpanHasher(joined)
    hashes = hasher(order, order + WINDOW)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = hashes[1:] == hashes[:-1]
    in_text = np.argsort(order)
    return first, piece[in_text], (order - first[piece])[in_text], (same[1:] | same[:-1])[in_text], hasher


def _runs(*changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run in which none of some columns changes."""
    new = np.ones(len(changes[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in changes], axis=0)
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(new))[: len(first)] - 1


def _sort_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows within groups of contexts, which arrive together. A group that is only a
    part of an anchor's contexts also returns its windows in strides, to be compared between parts.
    A stride is known by the bytes that all its windows have in common."""
    def solve(rows: list[dict]) -> pa.RecordBatch:
        first, piece, offset, repeated, hasher = repeated_starts([r["bytes"] for r in rows])
        known, several = np.array([r["times"] > 1 for r in rows]), np.array([r["parts"] > 1 for r in rows])
        keys, begins, parts, anchor = (np.array([r[name] for r in rows], np.int64) for name in ("text_key", "begin", "part", "at"))
        found = np.flatnonzero(repeated & ~known[piece])
        head, tail = _runs(piece[found], offset[found] - np.arange(len(found)))  # side by side: one interval
        head, tail, count = found[head], found[tail], len(head)

        single = np.flatnonzero(several[piece])
        stride = (anchor[piece[single]] - offset[single]) // STRIDE
        start, stop = _runs(piece[single], stride)
        stride, start, stop = stride[start], single[start], single[stop]
        begin, end = first[piece[start]] + offset[start], first[piece[stop]] + offset[stop] + WINDOW
        once = np.unique(hasher(begin, end), return_index=True)[1]
        stride, start, stop, begin, end = (x[once] for x in (stride, start, stop, begin, end))
        middle = first[piece[start]] + anchor[piece[start]] - stride * STRIDE
        common = hasher(middle, middle - STRIDE + 1 + WINDOW).view(np.int64)
        sizes = stop - start + 1
        ends = np.cumsum(sizes)
        windows = np.repeat(begin - ends + sizes, sizes) + np.arange(sizes.sum())

        head, tail = np.concatenate([head, start]), np.concatenate([tail, stop])
        return pa.record_batch({
            "text_key": pa.array(keys[piece[head]]), "begin": pa.array(begins[piece[head]] + offset[head]),
            "length": pa.array((offset[tail] - offset[head] + WINDOW).astype(np.int32)),
            "stride": pa.array(np.concatenate([np.zeros(count, np.int64), common]), mask=np.arange(len(head)) < count),
            "windows": pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(count + 1, np.int64), ends]).astype(np.int32)),
                                                pa.array(hasher(windows, windows + WINDOW).view(np.int64))),
            "part": pa.array(parts[piece[head]])})

    held, size, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            group = row["anchor"], row["part"]
            if size > BLOCK_BYTES and group != last:
                yield solve(held)
                held, size = [], 0
            held.append(row)
            size, last = size + len(row["bytes"]), group
    if held:
        yield solve(held)


def _in_several_parts(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in more than one part."""
    keys = rows.groupBy(key).agg((F.min("part") != F.max("part")).alias("several")).where("several").select(key)
    keys = materialize(keys, rows.sparkSession, f"shared_{key}s")
    return rows.join(keys, key, "left_semi")


def repeated_intervals(rows: DataFrame) -> DataFrame:
    """Distinct (text_key, begin, length) of stretches in which every window is repeated;
    ``rows`` has id, text and text_key, a hash of the text.

    An anchor may be as common as the corpus is large. Its contexts are therefore only counted
    with partial aggregates and matched in joins. Spark splits skewed joins between stored tables, but
    not those that follow an aggregate in one stage; so the aggregates are stored first."""
    spark = rows.sparkSession
    listed = materialize(rows.where(F.octet_length("text") >= WINDOW).mapInArrow(
        _list_contexts, "id long, text_key long, anchor long, context long, begin long, length int, at int"), spark, "contexts")
    met = listed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    met = materialize(met, spark, "common_anchors")
    met = materialize(listed.join(met, "anchor", "left_semi"), spark, "met_contexts")
    distinct = materialize(met.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("text_key", "id", "begin", "length", "at")).alias("one")), spark, "distinct_contexts")
    whole = met.join(distinct.where("times > 1").select("anchor", "context"), ["anchor", "context"], "left_semi").select("text_key", "begin", "length")

    unclear = distinct.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("parts"), F.count(F.lit(1)).alias("n"), F.min("times").alias("least"))
    unclear = materialize(unclear.where("n > 1 AND least = 1").select("anchor", "parts"), spark, "unclear_anchors")
    unclear = distinct.join(unclear, "anchor").withColumn("part", F.pmod("context", "parts"))
    wanted = unclear.groupBy("one.text_key", "one.id").agg(
        F.collect_list(F.struct("anchor", "one.begin", "one.length", "one.at", "times", "part", "parts")).alias("wanted")).alias("w")
    cut = (rows.alias("r").join(wanted, F.expr("r.text_key = w.text_key AND r.id <=> w.id")).select("r.text_key", "text", "wanted")
           .mapInArrow(_cut, "text_key long, anchor long, begin long, length int, at int, times long, part long, parts long, bytes binary"))
    solved = cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        _sort_contexts, "text_key long, begin long, length int, stride long, windows array<long>, part long")
    solved = materialize(solved, spark, "sorted_contexts")
    strides = _in_several_parts(solved.where("stride IS NOT NULL"), "stride")
    windows = strides.select("text_key", "begin", "part", F.posexplode("windows").alias("place", "window"))
    across = _in_several_parts(windows, "window").select("text_key", (F.col("begin") + F.col("place")).alias("begin"), F.lit(WINDOW).alias("length"))
    return whole.unionByName(solved.where("stride IS NULL").select(whole.columns)).unionByName(across).distinct()


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` less every byte covered by a 200-byte string that also starts
    anywhere else in the column, and with ``n_bytes`` (before), ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_bytes``.

    Strings are compared as UTF-8 within single texts, also with the same text, and judged on
    the input. Every copy of a repeated string goes. Bytes of a character that was cut are
    left out of ``text`` and kept in ``kept_bytes``. NULL texts count as empty and stay NULL;
    copies of rows count as other places. Input columns named like the new ones are replaced.

    Windows are gathered by an anchor that equal windows share. Contexts that occur twice as a
    whole are repeated; where contexts of an anchor differ, a suffix array over them finds the
    windows that they share."""
    spark = docs.sparkSession
    names = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    ids = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c != text]) if len(docs.columns) > 1 else F.lit(0).cast("long")
    filled = F.coalesce(docs[text].cast("string"), F.lit(""))
    found = repeated_intervals(docs.select(ids.alias("id"), filled.alias("text"), F.xxhash64(filled).alias("text_key")))
    found = materialize(found.groupBy("text_key").agg(F.collect_list(F.struct("begin", "length")).alias("cut")), spark, "repeats")
    key = unused_name([*docs.columns, *names])
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names], F.xxhash64(filled).alias(key))
    kept = kept.join(found.toDF(key, f"{key}_cut"), key, "left").drop(key)
    at = kept.columns.index(text)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, texts, sizes, removed, spans, left = batch.column(batch.num_columns - 1), [], [], [], [], []
            for row, value in enumerate(batch.column(at)):
                data, gone, runs = (value.as_py() or "").encode(), 0, 0
                sizes.append(len(data))
                if cuts[row].is_valid:
                    begin, length = (np.asarray(part) for part in cuts[row].values.flatten())
                    depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + length, minlength=len(data) + 1)
                    covered = np.cumsum(depth)[:-1] > 0
                    gone, runs = int(covered.sum()), int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                    data = np.frombuffer(data, np.uint8)[~covered].tobytes()
                removed.append(gone)
                spans.append(runs)
                left.append(data)
                texts.append(data.decode(errors="ignore") if value.is_valid else None)
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(left, pa.binary())],
                                             [*batch.schema.names[:-1], *names])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(remove, f"{schema}, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def dedup_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    left = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
