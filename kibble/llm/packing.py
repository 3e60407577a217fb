"""Packing of tokenised texts into training sequences under several limits at once."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level BPE cuts a text before it merges bytes: contractions, words, numbers, other
# signs (each with one leading space) and white space.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = 1
OPEN_SEQUENCES = 16
KNOWN_WORDS = 300_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


class _Known(dict):
    """Ids of words seen before, as little-endian 32-bit numbers."""

    def __init__(self, encode: Callable[[str], list[int]], before: str):
        super().__init__()
        self._encode, self._before = encode, before

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self._encode(self._before + word), np.uint32).tobytes()
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


class Encoder:
    """Byte-level BPE ids of whole texts. A single space after a non-space always begins a new
    pretoken, so texts are encoded by such words, and each word only the first time it is met.

    Added tokens, such as <|endoftext|>, have one id wherever they stand in a text. They are read
    from the JSON file of the same name beside ``rank_file``."""

    _merged = re.compile(r"\s\s(?:\s|\Z)")  # white space whose parts depend on what follows

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("texts", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._later = _Known(self._encode, " ")
        with open(os.path.splitext(rank_file)[0] + ".json", encoding="utf-8") as vocabulary:
            self._added = {token["content"]: np.array([token["id"]], np.uint32).tobytes() for token in json.load(vocabulary)["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cuts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self._added else None

    def __call__(self, text: str) -> bytes:
        if not any(token in text for token in self._added):
            return self._ordinary(text)
        return b"".join(self._added[part] if part in self._added else self._ordinary(part) for part in self._cuts.split(text) if part)

    def _ordinary(self, text: str) -> bytes:
        if self._merged.search(text):
            return np.array(self._encode(text), np.uint32).tobytes()
        first, *later = text.split(" ")
        return np.array(self._encode(first), np.uint32).tobytes() + b"".join(map(self._later.__getitem__, later))


@dataclass
class _Sequence:
    tokens: int = 0
    loss: int = 0
    pieces: list[tuple] = field(default_factory=list)  # (key, start, ids, tokens of the text, first with loss)


class Packer:
    """Packs texts one by one; ``take`` returns the pieces of finished sequences.

    What is left of a text after its full sequences is an item with three demands: tokens, one
    segment, loss-bearing tokens. It goes to the open sequence that it fits into and whose free
    room points the same way as its demands (the largest dot product of the two, as shares of
    the limits). Where none has room, the fullest is filled up with the item's head."""

    def __init__(self, limits: Limits, task: int):
        self.limits, self.open, self._next = limits, [], task << 32

    def _close(self, sequence: _Sequence) -> list[tuple]:
        number, offset, out = self._next, 0, []
        self._next += 1
        for key, start, ids, total, _ in sequence.pieces:
            out.append((key, start, len(ids) // 4, ids, total, number, offset))
            offset += len(ids) // 4
        return out

    def _add(self, sequence: _Sequence, key, start: int, ids: bytes, total: int, loss_from: int) -> None:
        sequence.pieces.append((key, start, ids, total, loss_from))
        sequence.tokens += len(ids) // 4
        sequence.loss += _loss(start, len(ids) // 4, loss_from)

    def _head(self, sequence: _Sequence, start: int, count: int, loss_from: int) -> int:
        """How many of ``count`` tokens from ``start`` on still fit."""
        if len(sequence.pieces) >= self.limits.segments:
            return 0
        return min(count, self.limits.tokens - sequence.tokens, max(0, loss_from - start) + self.limits.loss_tokens - sequence.loss)

    def take(self, key, ids: bytes, loss_from: int = 0) -> list[tuple]:
        """Add a text; its tokens from number ``loss_from`` on bear loss."""
        total, start, out, limits = len(ids) // 4, 0, [], self.limits
        while total - start >= limits.tokens and (head := self._head(_Sequence(), start, limits.tokens, loss_from)) == limits.tokens:
            out += self._close(_Sequence(pieces=[(key, start, ids[4 * start : 4 * (start + head)], total, loss_from)]))
            start += head
        while start < total:
            count = total - start
            loss = _loss(start, count, loss_from)
            fitting = [s for s in self.open if self._head(s, start, count, loss_from) == count]
            if fitting:
                chosen = max(fitting, key=lambda s: (
                    count * (limits.tokens - s.tokens) / limits.tokens**2
                    + (limits.segments - len(s.pieces)) / limits.segments**2
                    + loss * (limits.loss_tokens - s.loss) / limits.loss_tokens**2))
                head = count
            elif len(self.open) < OPEN_SEQUENCES:
                self.open.append(chosen := _Sequence())
                head = self._head(chosen, start, count, loss_from)
            else:
                chosen = max(self.open, key=lambda s: s.tokens)
                head = self._head(chosen, start, count, loss_from)
            if head:
                self._add(chosen, key, start, ids[4 * start : 4 * (start + head)], total, loss_from)
                start += head
            if not head or chosen.tokens == limits.tokens:
                self.open.remove(chosen)
                out += self._close(chosen)
        return out

    def finish(self) -> list[tuple]:
        """Close what is open. The last sequences are merged, and one that stays short is cut
        into powers of two, which need no padding."""
        out, last = [], _Sequence()
        for key, start, ids, total, loss_from in [piece for sequence in self.open for piece in sequence.pieces]:
            while ids:
                head = self._head(last, start, len(ids) // 4, loss_from)
                if head:
                    self._add(last, key, start, ids[: 4 * head], total, loss_from)
                    start, ids = start + head, ids[4 * head :]
                else:
                    out += self._halves(last)
                    last = _Sequence()
        self.open = []
        return out + self._halves(last)

    def _halves(self, sequence: _Sequence) -> list[tuple]:
        out, pieces, left = [], sequence.pieces, sequence.tokens
        while left:
            room, part = 1 << (left.bit_length() - 1), _Sequence()
            left -= room
            while room:
                key, start, ids, total, loss_from = pieces.pop(0)
                used = min(room, len(ids) // 4)
                part.pieces.append((key, start, ids[: 4 * used], total, loss_from))
                room -= used
                if 4 * used < len(ids):
                    pieces.insert(0, (key, start + used, ids[4 * used :], total, loss_from))
            out += self._close(part)
        return out


def _loss(start: int, count: int, loss_from: int) -> int:
    return max(0, start + count - max(start, loss_from))


def pack(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text", limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """One row per piece: (key, start, length, ids, doc_tokens, sequence_id, offset).

    A text becomes its BPE ids and an end-of-text id; no other special tokens are put in, but
    those that a text spells out keep their ids. Tokens of the
    column ``prompt``, if named, come first and bear no loss. ``ids`` holds little-endian
    unsigned 32-bit ids; piece ``start`` counts the text's tokens before it; pieces fill a
    sequence from 0 without gaps. NULL and empty texts are one end-of-text id; rows that repeat
    are packed each time; other columns are ignored.

    Every partition packs its own texts as it reads them and holds a few open sequences, so
    nothing is shuffled and memory does not grow with the data. Sequence ids hold the
    partition's number, so a task that runs again makes the same ones. Only the last sequences
    of a partition can be short, and those have lengths that are powers of two."""
    chosen = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                         (F.coalesce(F.col(prompt).cast("string"), F.lit("")) if prompt else F.lit("")).alias("prompt"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    end = np.array([END_OF_TEXT], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, done, held, kind = Encoder(rank_file), Packer(limits, TaskContext.get().partitionId()), [], 0, pa.int64()

        def table() -> pa.RecordBatch:
            columns = list(zip(*done))
            types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [p.split()[0] for p in schema.split(", ")])

        for batch in batches:
            kind = batch.column("key").type
            for k, t, p in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("prompt")):
                before = encoder(p.as_py()) if prompt else b""
                found = packer.take(k, before + encoder(t.as_py()) + end, len(before) // 4)
                done += found
                held += sum(len(piece[3]) for piece in found)
                if held > 8_000_000:
                    yield table()
                    done, held = [], 0
        done += packer.finish()
        if done:
            yield table()

    return chosen.mapInArrow(run, schema).withColumnRenamed("key", key)


def rank_file(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, each piece with a checksum of its ids."""
    packed = pack(spark.read.parquet(f"{tables}/documents.parquet"), rank_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
