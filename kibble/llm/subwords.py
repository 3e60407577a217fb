"""A text classifier of averaged subword embeddings, trained in numpy.

A text is the mean of the embeddings of all character n-grams of its words; a linear softmax
on that mean gives class probabilities. Embeddings and softmax are learned together. Words
never seen in training share n-grams, and so vectors, with words that were.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kibble.llm.textbytes import LOWER, NON_ALNUM, texts_of, unused_name

GRAMS = (4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8

# Standard errors by which the share of texts with an n-gram must differ between classes.
LEAST_DIFFERENCE = 4.0

_CODES = np.where(NON_ALNUM, 0, LOWER).astype(np.uint64)


def _slots(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: where its n-grams begin, and their embedding rows. An n-gram lies
    inside one word or takes in the separator on either side, which marks the word's edge."""
    codes = _CODES[data]
    letters = codes != 0
    inner = letters[1:-1] & letters[2:] if len(data) > 2 else letters[:0]
    packed = codes[:-2] | (codes[1:-1] << np.uint64(8)) | (codes[2:] << np.uint64(16)) if len(data) > 2 else codes[:0]
    for size in range(4, max(GRAMS) + 1):
        if len(data) < size:
            return
        count = len(data) - size + 1
        packed = packed[:count] | (codes[size - 1 :] << np.uint64(8 * size - 8))
        if size > 4:
            inner = inner[:count] & letters[size - 2 : len(data) - 1]
        else:
            inner = inner[:count]
        if size in GRAMS:
            at = np.flatnonzero(inner)
            yield at, ((packed[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)).astype(np.int64)


def padded(text) -> F.Column:
    """The text between two spaces, so that its first and last word have edges."""
    return F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" "))


class SubwordClassifier:
    """``weights[bucket, class]`` is what an n-gram adds to a class before averaging."""

    def __init__(self, classes: Sequence, weights: np.ndarray, bias: np.ndarray):
        self.classes, self.weights, self.bias = list(classes), weights, bias

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Class probabilities of padded texts. A text without n-grams gets the bias alone."""
        out = np.zeros((len(column), len(self.classes)))
        for texts in texts_of(column):
            sums, counts = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
            for at, slots in _slots(texts.data):
                first = np.searchsorted(at, texts.offsets)
                counts += np.diff(first)
                for k in range(1, len(self.classes)):
                    running = np.concatenate([[0.0], np.cumsum(self.weights[slots, k], dtype=np.float64)])
                    sums[:, k] += running[first[1:]] - running[first[:-1]]
            out[texts.rows] = sums / np.maximum(counts, 1)[:, None]
        out = np.exp(out + self.bias - (out + self.bias).max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def _telling(bags: list, labels: np.ndarray, classes: int) -> np.ndarray:
    """Which n-grams are clearly more or less common in texts of one class than in the others.
    The rest would only add noise, most of all to short and repetitive texts."""
    known = np.zeros(BUCKETS, bool)
    with_gram = np.stack([np.bincount(np.concatenate([bags[i][0] for i in np.flatnonzero(labels == k)] or [np.zeros(0, np.int32)]),
                                      minlength=BUCKETS) for k in range(classes)])
    for k in range(classes):
        inside, outside = max(1, (labels == k).sum()), max(1, (labels != k).sum())
        own, other = with_gram[k], with_gram.sum(axis=0) - with_gram[k]
        pooled = (own + other) / (inside + outside)
        error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / inside + 1 / outside))
        known |= np.abs(own / inside - other / outside) >= LEAST_DIFFERENCE * error
    return known


def train(texts: pa.Array, labels: np.ndarray, classes: Sequence, steps: int = 800, rate: float = 0.5, seed: int = 7) -> SubwordClassifier:
    """Fit a classifier of padded ``texts``; ``labels`` are indexes into ``classes``. It takes at
    least ``steps`` steps of 32 texts and sees every text 12 times or more."""
    bags = []
    for chunk in texts_of(texts):
        found = [[], []]
        for at, slots in _slots(chunk.data):
            found[0].append(np.searchsorted(chunk.offsets, at, side="right") - 1)
            found[1].append(slots)
        pair = np.concatenate(found[0]) * BUCKETS + np.concatenate(found[1]) if found[0] else np.zeros(0, np.int64)
        pair, count = np.unique(pair, return_counts=True)
        first = np.searchsorted(pair, np.arange(len(chunk) + 1) * BUCKETS)
        for a, b in zip(first[:-1], first[1:]):
            bags.append(((pair[a:b] % BUCKETS).astype(np.int32), (count[a:b] / max(1, count[a:b].sum())).astype(np.float32)))
    known = _telling(bags, labels, len(classes))
    bags = [(slots[known[slots]], share[known[slots]]) for slots, share in bags]
    random = np.random.default_rng(seed)
    table = (random.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * known[:, None]).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, len(classes))).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    seen, seen_softmax = np.full(BUCKETS, 1e-8, np.float32), np.full(softmax.shape, 1e-6, np.float32)
    for _ in range(max(12, steps * 32 // max(1, len(bags)))):
        for group in np.array_split(random.permutation(len(bags)), math.ceil(len(bags) / 32)) if known.any() else []:
            slots = np.concatenate([bags[i][0] for i in group])
            share = np.concatenate([bags[i][1] for i in group])
            sizes = np.array([len(bags[i][0]) for i in group])
            # A text without telling n-grams has mean 0: it shows how likely each class is then.
            mean = np.zeros((len(group), DIMENSIONS), np.float32)
            if len(slots):
                mean[sizes > 0] = np.add.reduceat(table[slots] * share[:, None], (np.cumsum(sizes) - sizes)[sizes > 0])
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(group)), labels[group]] -= 1
            gradient = np.repeat(error @ softmax.T, sizes, axis=0) * share[:, None]
            # Adagrad: n-grams of few texts keep large steps, common ones soon move little.
            touched, inverse = np.unique(slots, return_inverse=True)
            total = np.stack([np.bincount(inverse, gradient[:, d], len(touched)) for d in range(DIMENSIONS)], axis=1)
            seen[touched] += (total**2).mean(axis=1)
            table[touched] -= (rate * total / np.sqrt(seen[touched])[:, None]).astype(np.float32)
            step = mean.T @ error / len(group)
            seen_softmax += step**2
            softmax -= 0.1 * rate * step / np.sqrt(seen_softmax)
            bias -= 0.1 * rate * error.mean(axis=0)
    weights = table @ softmax
    return SubwordClassifier(classes, weights - weights[:, :1], bias - bias[0])


def labelled_sample(texts: DataFrame, labels: DataFrame, key: str, label: str, per_class: int, classes: Sequence) -> tuple[pa.Array, np.ndarray]:
    """Padded texts and class indexes of at most ``per_class`` labelled rows of each class,
    those whose key hashes lowest. ``texts`` needs the columns ``key`` and ``text``."""
    rows = [labels.where((F.col(label) == value) & F.col(key).isNotNull()).select(F.col(key), F.lit(i).alias("class_index"))
            .orderBy(F.xxhash64(key), key).limit(per_class) for i, value in enumerate(classes)]
    chosen = rows[0]
    for more in rows[1:]:
        chosen = chosen.unionByName(more)
    table = texts.join(F.broadcast(chosen), key).select(F.xxhash64(key).alias("order"), padded(F.col("text")).alias("text"), "class_index").toArrow()
    table = table.sort_by([("order", "ascending"), ("class_index", "ascending"), ("text", "ascending")])
    return table["text"].combine_chunks(), table["class_index"].to_numpy().astype(np.int64)


def with_probabilities(docs: DataFrame, text: str, model: SubwordClassifier, add: Callable[[pa.Array, np.ndarray], dict[str, pa.Array]], columns: str) -> DataFrame:
    """``docs`` with the columns (DDL in ``columns``) that ``add`` makes of the padded texts and
    their class probabilities. An input column of such a name is replaced."""
    names = [part.split()[0] for part in columns.split(", ")]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names])
    shared = docs.sparkSession.sparkContext.broadcast((model.classes, model.weights, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SubwordClassifier(*shared.value)
        for batch in batches:
            text_column = batch.column(batch.num_columns - 1)
            made = add(text_column, model.probabilities(text_column))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made.values()], [*batch.schema.names[:-1], *names])

    schema = StructType(kept.schema.fields + StructType.fromDDL(columns).fields)
    return kept.withColumn(unused_name(kept.columns), padded(docs[f"`{text}`"])).mapInArrow(score, schema)
