"""Keyed random draws.

A draw is a pure function of ``(seed, stream, key columns)``: the 64-bit xxHash of those
values, whose top 53 bits are scaled into ``[0, 1)``. Unlike ``rand(seed)``, the value of
a row never depends on how the data is partitioned, on arrival order, on retries after a
lost executor or on which other rows are present, so every "random" result is
reproducible and can be recomputed anywhere. Everything is a built-in expression and
stays inside whole-stage code generation.

Give every decision its own stream name; keys must identify the row uniquely.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_hash(seed: int, stream: str, *keys: Column | str) -> Column:
    """64-bit hash of the seed (as a long), the stream name and the key columns."""
    return F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(stream), *[_as_col(k) for k in keys])


def uniform(seed: int, stream: str, *keys: Column | str) -> Column:
    """Uniform double in ``[0, 1)`` for ``(seed, stream, keys)``, exact in a double."""
    h = key_hash(seed, stream, *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def cumulative_thresholds(weights: Sequence[float]) -> list[float]:
    """Inner cut points of the cumulative weights, scaled to ``[0, 1]``."""
    fr = [Fraction(w).limit_denominator(10**9) for w in weights]
    if any(w < 0 for w in fr) or sum(fr) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = sum(fr)
    out, acc = [], Fraction(0)
    for w in fr[:-1]:
        acc += w
        out.append(float(acc / total))
    return out


def weighted_index(u: Column, weights: Sequence[float]) -> Column:
    """0-based index chosen by ``u`` with probability proportional to ``weights``."""
    cuts = cumulative_thresholds(weights)
    if not cuts:
        return F.lit(0)
    idx = F.lit(0)
    for t in cuts:
        idx = idx + F.when(u >= F.lit(t), 1).otherwise(0)
    return idx


def weighted_label(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """One label of ``choices`` (label, weight), chosen by ``u``."""
    labels = [c for c, _ in choices]
    idx = weighted_index(u, [w for _, w in choices])
    return F.element_at(F.array(*[F.lit(x) for x in labels]), idx + 1)


def uniform_int(u: Column, lo: int, hi: int) -> Column:
    """Integer in ``[lo, hi]`` (inclusive), uniform, as a long."""
    return (F.lit(int(lo)) + F.floor(u * F.lit(int(hi) - int(lo) + 1))).cast("long")


def poisson_thresholds(rate: float) -> list[float]:
    """CDF values F(0), F(1), ... of Poisson(rate) until the tail is below 2**-53."""
    if rate < 0:
        raise ValueError("rate must be non-negative")
    if rate == 0:
        return []
    out, p, acc, k = [], math.exp(-rate), 0.0, 0
    while True:
        acc += p
        out.append(min(acc, 1.0))
        k += 1
        if acc >= 1.0 - 2.0**-53 or (k > rate and p < 2.0**-60):
            break
        p = p * rate / k
    return out


# Largest rate drawn from one uniform; larger rates are a sum of independent parts,
# which keeps the threshold list short.
_MAX_PART_RATE = 16.0


def poisson_count(seed: int, stream: str, rate: float, *keys: Column | str) -> Column:
    """Poisson(rate) count for the row keyed by ``keys``, by inverse CDF of keyed draws."""
    if rate <= 0:
        return F.lit(0).cast("int")
    parts = max(1, math.ceil(rate / _MAX_PART_RATE))
    part_rate = rate / parts
    cuts = poisson_thresholds(part_rate)
    total = F.lit(0)
    for p in range(parts):
        u = uniform(seed, f"{stream}#{p}", *keys)
        k = F.lit(0)
        for t in cuts:
            k = k + F.when(u >= F.lit(t), 1).otherwise(0)
        total = total + k
    return total.cast("int")
