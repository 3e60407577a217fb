"""Mergeable fingerprints of documents: all shingle hashes below a fixed threshold."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.textbytes import Words, distinct_within, mix, shingles, sums_within, texts_of

SHINGLE_WORDS = 5
# One hash in so many is kept, of every text alike. Sketches of a short and a very long text
# therefore hold the same share of what they have in common.
KEPT_OF = 4


def sketches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The kept hashes of each text (ascending, distinct), where each text's begin, and a
    64-bit sum of all its distinct shingles, which tells sets apart that keep no hash."""
    kept, starts, sums, base = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], 0
    for chunk in texts_of(texts):
        values, first = shingles(Words(chunk), SHINGLE_WORDS)
        low = values < np.uint64((1 << 64) // KEPT_OF)
        sums.append(mix(sums_within(mix(values), first)))
        running = np.concatenate([[0], np.cumsum(low)])
        values, first = distinct_within(values[low] >> np.uint64(32), running[first])
        kept.append(values)
        starts.append(first[1:] + base)
        base += len(values)
    return np.concatenate(kept), np.concatenate(starts), np.concatenate(sums)


def fingerprint_strings(sketch: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[str]:
    """``<sum of all shingles, hex>:<kept hashes, base64 of little-endian 32-bit numbers>``."""
    values, first, sums = sketch
    data, ends = values.astype("<u4").tobytes(), (4 * first).tolist()
    return [f"{s:016x}:{base64.b64encode(data[a:b]).decode()}" for s, a, b in zip(sums.tolist(), ends[:-1], ends[1:])]


def read_fingerprint(fingerprint: str) -> tuple[str, np.ndarray]:
    """The sum and the kept hashes of a fingerprint."""
    total, _, kept = fingerprint.partition(":")
    return total, np.frombuffer(base64.b64decode(kept), "<u4")


def containment(part: str, whole: str) -> float:
    """Estimated share of the shingles behind ``part`` that are also behind ``whole``. The union
    of two texts' hashes is the sketch of both together, so fingerprints can be merged first."""
    (a_sum, a), (b_sum, b) = read_fingerprint(part), read_fingerprint(whole)
    return float(np.isin(a, b).mean()) if len(a) else float(a_sum == b_sum)


def _overlaps(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Resemblance of the texts of ``a`` to those of ``b`` (as many), and their containment in
    each other."""
    sizes_a, sizes_b = np.diff(a[1]), np.diff(b[1])
    owner = np.concatenate([np.repeat(np.arange(len(sizes_a)), sizes_a), np.repeat(np.arange(len(sizes_b)), sizes_b)])
    both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | np.concatenate([a[0], b[0]]))
    union = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(sizes_a))
    common, same = sizes_a + sizes_b - union, (a[2] == b[2]).astype(float)
    share = lambda of: np.where(of > 0, common / np.maximum(of, 1), same)
    return np.where(same > 0, 1.0, share(union)), share(sizes_a), share(sizes_b)


def _in_id_order(docs: DataFrame) -> DataFrame:
    """Rows (bucket, tail, doc_id, text) so that the row after each one is the next document.

    Ranges of ids with about as many documents each become partitions. The first document of
    each range is also the last row (``tail``) of the range before, and that of the first range
    ends the last one. Only range bounds and first ids, one each per partition, reach the
    driver; each text is shuffled once."""
    spark = docs.sparkSession
    count = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / count for i in range(1, count)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 100 * count)).first()[0] or []
    bounds = sorted(set(bounds))
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    placed = docs.withColumn("bucket", F.greatest(bucket, F.lit(0)).cast("int"))
    heads = sorted((r.bucket, r.head.doc_id) for r in placed.groupBy("bucket").agg(F.min(F.struct("doc_id")).alias("head")).collect())
    tails = spark.createDataFrame([(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)], "head long, before int")
    rows = placed.join(F.broadcast(tails), F.col("doc_id").eqNullSafe(F.col("head")), "left")
    own = F.struct("bucket", F.lit(False).alias("tail"))
    copy = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("tail"))
    rows = rows.select("doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("to"))
    rows = rows.select("to.*", "doc_id", "text")
    return rows.repartitionById(len(bounds) + 1, F.col("bucket")).sortWithinPartitions("bucket", "tail", "doc_id", "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            table = pa.Table.from_batches([*([last] if last else []), batch.slice(start, 1000)]).combine_chunks().to_batches()[0]
            last = table.slice(table.num_rows - 1)
            texts = table["text"].to_pylist()
            sizes = [len(t) for t in texts[:-1]]
            edited = [t[: n - n // 2] + after[: n // 2] for t, n, after in zip(texts, sizes, texts[1:])]
            own, changed = sketches(table["text"]), sketches(pa.array(edited, pa.large_string()))
            count = len(sizes)
            shorter = (own[0][: own[1][count]], own[1][:-1], own[2][:-1])
            after = (own[0][own[1][1] :], own[1][1:] - own[1][1], own[2][1:]) if count else shorter
            near_edited, near_next = _overlaps(shorter, changed), _overlaps(shorter, after)
            made = pa.table({
                "doc_id": table["doc_id"][:-1],
                "n_chars": pa.array(sizes, pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array(fingerprint_strings(shorter), pa.string()),
                "edited_fingerprint": pa.array(fingerprint_strings(changed), pa.string()),
                "near_edited": pa.array(near_edited[0]),
                "near_next": pa.array(near_next[0]),
                "in_edited": pa.array(near_edited[1]),
                "in_next": pa.array(near_next[1]),
            })
            yield from made.filter(pc.invert(table["tail"][:-1])).to_batches()


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how alike they are.

    In the edited form the last half of the characters gives way to the first as many of the
    next document by ``doc_id`` (the first document follows the last). ``near_*`` estimate the
    Jaccard similarity of the five-word shingles, ``in_*`` the share of the text's shingles that
    the other has. NULL texts count as empty; equal texts have equal fingerprints. Rows with
    equal ids are ordered by text, a NULL id comes first. Other columns are ignored."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return _in_id_order(rows).mapInArrow(_compare, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, in_edited double, in_next double"))


def fingerprint_documents(spark: SparkSession, tables: str) -> DataFrame:
    return fingerprint_with_edits(spark.read.parquet(f"{tables}/documents.parquet"))
