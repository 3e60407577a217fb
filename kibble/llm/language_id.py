"""Languages of words in code-switched text, by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kibble.llm.subwords import labelled_sample, padded
from kibble.llm.textbytes import LOWER, NON_ALNUM, Words, texts_of

GRAMS = (2, 3, 4)
BITS = 16
SAMPLE_PER_LANGUAGE = 500
LANES_BYTES = 1 << 22
UNKNOWN = "und"

# Training sequences: so many at once, of so many words, in runs of one language of this mean length.
SEQUENCES, LENGTH, RUN = 64, 48, 12
STEPS = 500

_CODES = np.where(NON_ALNUM, 0, LOWER).astype(np.uint8)


def _gram_slots(codes: np.ndarray, size: int, places: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The feature of the ``size`` codes from each of ``places`` on, by default from all. White space and signs have
    one code, so n-grams at a word's edge are its affixes."""
    ways = len(codes) - size + 1
    packed = np.zeros(max(0, ways) if isinstance(places, slice) else len(places), np.uint64)
    for k in range(size):
        following = codes[k : k + len(packed)] if isinstance(places, slice) else codes[places + k]
        packed |= following.astype(np.uint64) << np.uint64(8 * k)
    return ((packed * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) >> np.uint64(64 - BITS)).astype(np.int64)


def _word_slots(words: Words) -> np.ndarray:
    """The lexicon feature of each word."""
    return (1 << BITS) + (words.hashes() >> np.uint64(64 - BITS)).astype(np.int64)


class Tagger:
    """``weights[feature, language]`` and ``moves[from, to]``, both log factors."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves

    def emissions(self, words: Words) -> np.ndarray:
        """Log factor of each language for each word: the sum over its features."""
        out = self.weights[_word_slots(words)].astype(np.float64)
        codes = _CODES[words.texts.data]
        for size in GRAMS:
            slots = _gram_slots(codes, size)
            begin, end = words.starts - 1, np.maximum(words.starts - 1, words.ends + 2 - size)
            for k in range(len(self.languages)):
                running = np.concatenate([[0.0], np.cumsum(self.weights[slots, k], dtype=np.float64)])
                out[:, k] += running[end] - running[begin]
        return out

    def _sweep(self, emissions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Factors of each word, and what its text says of it from the left (itself included) and from the right,
        all up to a scale. Texts run side by side, the longest first, so that ended ones drop out."""
        factors = np.exp(emissions - emissions.max(axis=1, keepdims=True, initial=-np.inf))
        moves, sizes = np.exp(self.moves), np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        heads, sizes = first[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        forward = factors / factors.sum(axis=1, keepdims=True)
        for t in range(1, len(active)):
            at = heads[: active[t]] + t
            reached = (forward[at - 1] @ moves) * factors[at]
            forward[at] = reached / reached.sum(axis=1, keepdims=True)
        backward = np.ones_like(factors)
        for t in range(len(active) - 2, -1, -1):
            at = heads[: active[t + 1]] + t
            reached = (backward[at + 1] * factors[at + 1]) @ moves.T
            backward[at] = reached / reached.sum(axis=1, keepdims=True)
        return factors, forward, backward

    def posteriors(self, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each language for each word given its whole text (forward-backward)."""
        _, forward, backward = self._sweep(emissions, first)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def expectations(self, emissions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The posteriors, and the expected number of moves from each language to each other one."""
        factors, forward, backward = self._sweep(emissions, first)
        both = forward * backward
        inside = np.ones(len(factors), bool)
        inside[first[:-1][np.diff(first) > 0]] = False
        at = np.flatnonzero(inside)
        pairs = forward[at - 1][:, :, None] * np.exp(self.moves) * (factors[at] * backward[at])[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        return both / both.sum(axis=1, keepdims=True), pairs.sum(axis=0)


class _Lessons:
    """The words of labelled (padded) texts. Only their bytes and places are held; the features of
    a word, several times its size, are made when it is used."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        codes, starts, ends, lexicon, language, base = [], [], [], [], [], 0
        for chunk in texts_of(texts):
            words = Words(chunk, NON_ALNUM)
            codes.append(_CODES[chunk.data])
            starts.append(words.starts + base)
            ends.append(words.ends + base)
            lexicon.append(_word_slots(words))
            language.append(np.repeat(labels[chunk.rows], words.counts))
            base += len(chunk.data)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        self.codes, self.starts, self.ends = join(codes, np.uint8), join(starts, np.int64), join(ends, np.int64)
        self.lexicon, self.language = join(lexicon, np.int32), join(language, np.int32)

    def features(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All features of ``words``, and which of them each belongs to, in their order."""
        owners, slots = [np.arange(len(words))], [self.lexicon[words].astype(np.int64)]
        for size in GRAMS:
            count = np.maximum(0, self.ends[words] + 3 - size - self.starts[words])
            owner = np.repeat(np.arange(len(words)), count)
            places = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + self.starts[words][owner] - 1
            owners.append(owner)
            slots.append(_gram_slots(self.codes, size, places))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(slots)[order], owner[order]


def train_tagger(texts: pa.Array, labels: np.ndarray, languages: list[str], seed: int = 5) -> Tagger:
    """Fit the field to word sequences that switch between languages, made by joining runs of
    words of differently labelled (padded) texts. Features and transitions are learned together
    from the gradient of the sequences' likelihood: what occurs less what the field expects."""
    lessons, count = _Lessons(texts, labels), len(languages)
    tagger = Tagger(languages, np.zeros((2 << BITS, count), np.float32), np.zeros((count, count)))
    places = [p for p in (np.flatnonzero(lessons.language == k) for k in range(count)) if len(p)]
    if not places:
        return tagger
    random = np.random.default_rng(seed)
    seen, seen_moves = np.full(2 << BITS, 1e-4, np.float32), np.full((count, count), 1e-2)
    first = np.arange(0, SEQUENCES * LENGTH + 1, LENGTH)
    for _ in range(STEPS):
        switch = random.random((SEQUENCES, LENGTH)) < 1 / RUN
        switch[:, 0] = True
        run = np.cumsum(switch.ravel()) - 1
        origin = np.array([places[k][int(u * len(places[k]))] for k, u in zip(random.integers(0, len(places), run[-1] + 1), random.random(run[-1] + 1))])
        within = np.arange(len(run)) - np.flatnonzero(switch.ravel())[run]
        word = np.minimum(origin[run] + within, len(lessons.language) - 1)
        chosen, owner = lessons.features(word)
        emissions = np.add.reduceat(tagger.weights[chosen], np.searchsorted(owner, np.arange(len(word)))).astype(np.float64)
        found, moves = tagger.expectations(emissions, first)
        truth = np.eye(count)[lessons.language[word]]
        error = truth - found
        gradient = np.stack([np.bincount(chosen, error[owner, k], 2 << BITS) for k in range(count)], axis=1) / SEQUENCES
        seen += (gradient**2).mean(axis=1)
        tagger.weights += (0.1 * gradient / np.sqrt(seen)[:, None]).astype(np.float32)
        true = truth.reshape(SEQUENCES, LENGTH, count)
        step = (np.einsum("sti,stj->ij", true[:, :-1], true[:, 1:]) - moves) / SEQUENCES
        seen_moves += step**2
        tagger.moves = tagger.moves + 0.1 * step / np.sqrt(seen_moves)
    return tagger


def identify_languages(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred``, ``score`` and ``word_shares``.

    Every word of the whole text gets a probability of each language. ``word_shares`` are their
    means, ``lang_pred`` the language with the largest (the first by name on ties) and ``score``
    its share. A NULL text or one without letters is ``und`` with score 0. Input columns named
    like the new ones are replaced. Repeated rows get equal results."""
    names = ["lang_pred", "score", "word_shares"]
    fields = [f for f in docs.schema.fields if f.name not in (*names, text)]
    rows = docs.select(*[F.col(f"`{f.name}`") for f in fields], padded(docs[f"`{text}`"]), F.coalesce(docs[f"`{text}`"].rlike(r"\p{L}"), F.lit(False)))
    shared = docs.sparkSession.sparkContext.broadcast((tagger.languages, tagger.weights, tagger.moves))

    def shares_of(parts: list[tuple[np.ndarray, np.ndarray]], tagger: Tagger) -> np.ndarray:
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        first = np.concatenate([[0], np.cumsum(sizes)])
        found = np.concatenate([np.zeros((1, len(tagger.languages))), np.cumsum(tagger.posteriors(np.concatenate([e for e, _ in parts]), first), axis=0)])
        return (found[first[1:]] - found[first[:-1]]) / np.maximum(sizes, 1)[:, None]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(*shared.value)
        for batch in batches:
            shares, parts, held = [np.zeros((0, len(tagger.languages)))], [], 0
            for texts in texts_of(batch.column(len(fields))):
                words = Words(texts, NON_ALNUM)
                parts.append((tagger.emissions(words), words.first))
                held += len(texts.data)
                if held > LANES_BYTES:
                    shares.append(shares_of(parts, tagger))
                    parts, held = [], 0
            shares = np.concatenate([*shares, *([shares_of(parts, tagger)] if parts else [])])
            known = np.asarray(batch.column(len(fields) + 1)) & (shares.sum(axis=1) > 0)
            best = shares.argmax(axis=1) if len(tagger.languages) else np.zeros(len(known), int)
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-2],
                pa.array([tagger.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()),
                pa.array(np.where(known, shares.max(axis=1, initial=0.0), 0.0)),
                pa.array([dict(zip(tagger.languages, row)) if ok else {} for row, ok in zip(shares.tolist(), known)], pa.map_(pa.string(), pa.float64())),
            ], [*[f.name for f in fields], *names])

    added = StructType.fromDDL("lang_pred string, score double, word_shares map<string,double>")
    return rows.mapInArrow(identify, StructType(fields + added.fields))


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Tagger:
    """A tagger from the column ``lang`` of at most ``per_language`` texts of each language."""
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out())
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return Tagger([], np.zeros((2 << BITS, 0), np.float32), np.zeros((0, 0)))
    return train_tagger(*labelled_sample(docs.select("doc_id", "text"), labelled, "doc_id", "lang", per_language, languages), languages)


def identify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document: (doc_id, held_out, lang_pred, score, word_shares)."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), learn_from(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "word_shares")
