"""Runs of words that repeat with a period, found by an enhanced suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kibble.llm.textbytes import list_column, texts_of

LEAST_WORDS = 12


class SuffixRanks:
    """Suffixes of a sequence of letters in order, by prefix doubling.

    ``order`` holds their starts and ``place`` where each start stands in it. ``levels[k]`` has
    equal numbers for two starts exactly if the next ``2**k`` letters are the same, which gives the
    common length of any two places in a few steps. Only suffixes that still tie are sorted again."""

    def __init__(self, letters: np.ndarray):
        size = len(letters)
        self.letters, self.order = letters, np.argsort(letters, kind="stable")
        starts = np.ones(size, bool)
        starts[1:] = letters[self.order[1:]] != letters[self.order[:-1]]
        self.place = np.empty(size, np.int64)
        self.place[self.order] = np.maximum.accumulate(np.where(starts, np.arange(size), 0))
        self.levels = [self.place.copy()]
        tied = self._tied(np.arange(size), starts)
        step = 1
        while len(tied):
            suffix = self.order[tied]
            after = np.where(suffix + step < size, self.place[np.minimum(suffix + step, size - 1)], -1)
            key = self.place[suffix] * (size + 1) + after + 1
            sort = np.argsort(key, kind="stable")
            suffix, key = suffix[sort], key[sort]
            starts = np.ones(len(tied), bool)
            starts[1:] = key[1:] != key[:-1]
            self.order[tied] = suffix
            self.place[suffix] = np.maximum.accumulate(np.where(starts, tied, 0))
            self.levels.append(self.place.copy())
            tied = self._tied(tied, starts)
            step *= 2

    @staticmethod
    def _tied(slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The slots whose group, begun by the last of ``starts``, has more than one member."""
        alone = starts.copy()
        alone[:-1] &= starts[1:]
        return slots[~alone]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters are the same from ``a`` and ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = a + length, b + length
            inside = np.maximum(x, y) < len(self.letters)
            same = inside & (self.levels[k][np.where(inside, x, 0)] == self.levels[k][np.where(inside, y, 0)])
            length[same] += 1 << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters are the same just before ``a`` and ``b`` (``a`` before ``b``)."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y = a - length - (1 << k), b - length - (1 << k)
            same = (x >= 0) & (self.levels[k][np.maximum(x, 0)] == self.levels[k][np.maximum(y, 0)])
            length[same] += 1 << k
        return length


def _lcp_intervals(common: np.ndarray) -> np.ndarray:
    """Rows (depth, first slot, last slot, first and last slot of the largest child) of all
    intervals of suffixes with more than one member that share ``depth`` letters, none of
    depth 0. ``common[j]`` is what slot ``j`` shares with the slot before. The intervals are
    opened and closed on one pass; no tree is built."""
    found, open_ = [], []
    for slot, shared in enumerate(common.tolist() + [0]):
        first, last = slot - 1, slot - 1
        while open_ and open_[-1][0] > shared:
            depth, begin, big, end = open_.pop()
            if last - first > end - big:
                big, end = first, last
            first, last = begin, slot - 1
            found.append((depth, first, last, big, end))
        if shared:
            if open_ and open_[-1][0] == shared:
                if last - first > open_[-1][3] - open_[-1][2]:
                    open_[-1] = (shared, open_[-1][1], first, last)
            else:
                open_.append((shared, first, first, last))
    return np.array(found, np.int64).reshape(-1, 5)


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` to its ``last``, and which pair each comes from."""
    sizes = np.maximum(0, last - first + 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def runs_of(letters: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``letters``, by start, then period.

    A run is a stretch of at least ``least`` letters and two periods whose letters one period
    apart are the same, and which no neighbouring letter extends. ``period`` is its smallest.

    Every run ends in a square (a word sequence twice) that is not followed by its own first
    letter. Both halves then lie in one interval of suffixes that share exactly one period, in
    different children. So for each interval the suffixes outside its largest child are asked
    whether the suffix one depth after or before lies in the interval too. Such a square is
    rotated to the left as far as its letters repeat, and equal stretches are merged."""
    if len(letters) < max(least, 2):
        return np.zeros((0, 3), np.int64)
    ranks = SuffixRanks(letters)
    common = np.zeros(len(letters), np.int64)
    near = np.flatnonzero(letters[ranks.order[1:]] == letters[ranks.order[:-1]]) + 1
    common[near] = ranks.common(ranks.order[near - 1], ranks.order[near])
    depth, first, last, big, end = _lcp_intervals(common).T
    slots, owners = zip(_spread(first, big - 1), _spread(end + 1, last))
    slot, owner = np.concatenate(slots), np.concatenate(owners)
    suffix, period = ranks.order[slot], depth[owner]
    squares = []
    for start, other in ((suffix, suffix + period), (suffix - period, suffix - period)):
        inside = (other >= 0) & (other < len(letters))
        place = ranks.place[np.where(inside, other, 0)]
        inside &= (place >= first[owner]) & (place <= last[owner])
        squares.append(np.stack([start[inside], period[inside]], axis=1))
    start, period = np.concatenate(squares).T
    after = start + 2 * period
    branching = (after >= len(letters)) | (letters[np.minimum(after, len(letters) - 1)] != letters[start + period])
    start, period = start[branching], period[branching]
    rotated = ranks.common_before(start, start + period)
    start, length = start - rotated, 2 * period + rotated
    long = length >= least
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    runs = np.stack([start, length, period], axis=1)[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_and_rest(texts: pa.Array, least: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of each of some texts."""
    lists = pc.ascii_split_whitespace(texts)
    words, holder = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    words, holder = words.filter(real), np.asarray(holder.filter(real)).astype(np.int64)
    first = np.searchsorted(holder, np.arange(len(texts) + 1))
    coded = words.dictionary_encode()
    # Words of different texts never count as the same.
    letters = holder * max(1, len(coded.dictionary)) + np.asarray(coded.indices)
    runs = runs_of(letters, least)
    text_of_run = holder[runs[:, 0]]
    change = np.zeros(len(letters) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[first]
    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), words.filter(pa.array(kept))), " ")
    columns = [runs[:, 0] - first[text_of_run], runs[:, 1], runs[:, 2]]
    found = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    return pa.array(np.diff(first)), list_column(found, np.searchsorted(text_of_run, np.arange(len(texts) + 1))), rest


def collapse_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``; input columns so named are replaced.

    Words are parted by ASCII white space. ``runs`` is an array of (start, length, period), in
    words from 0, of all stretches of at least ``least`` words that repeat with that period (see
    ``runs_of``), overlapping ones included. ``collapsed`` has the words that remain, joined by
    single spaces, when every run keeps its first period only.

    A NULL text counts as empty: no words, no runs and an empty rest. Each row is judged on its own, so
    repeated rows get equal results. Whole texts are handled within their task, without a shuffle."""
    names = ["n_words", "runs", "collapsed"]
    kept = [f for f in docs.schema.fields if f.name not in names]
    rows = docs.select(*[F.col(f"`{f.name}`") for f in kept], F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for chunk in texts_of(texts):
                made = _runs_and_rest(texts[chunk.rows], least)
                yield pa.RecordBatch.from_arrays([*[c[chunk.rows] for c in batch.columns[:-1]], *made], [*[f.name for f in kept], *names])

    added = StructType.fromDDL("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return rows.mapInArrow(find, StructType(kept + added.fields))


def describe_runs(docs: DataFrame) -> DataFrame:
    """One row for each document: its number of runs, the longest one (the first of several,
    with the smallest period) with its exponent in thousandths, and checksums of the list of runs and
    of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
