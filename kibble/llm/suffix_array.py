"""Suffix arrays by linear grouping."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (small integers) in ascending order.

    First the suffixes are grouped by their longest Lyndon prefix. Groups begin as equal first
    letters and are taken in descending order. For each suffix of a group the nearest suffix
    before it in a smaller group is its previous-smaller pointer, and a suffix that so many of the
    group point at moves behind the others of its own group, in a new group for each number.
    Then the order inside the groups is emitted from the smallest suffix on: whatever stands
    before the next suffix, and its chain of pointers, takes the next free places of its groups.
    No suffix is renamed or sorted again."""
    size = len(text) + 1
    letters = np.concatenate([np.asarray(text, np.int64) + 1, [0]])
    order = np.argsort(letters, kind="stable")
    sizes = np.bincount(letters)
    begins = np.cumsum(sizes) - sizes
    group = begins[letters].tolist()
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    order, place, held = order.tolist(), place.tolist(), [0] * size
    for begin, count in zip(begins.tolist(), sizes.tolist()):
        if count:
            held[begin] = count
    smaller = [-1] * size

    end = size
    while end > 0:
        begin = group[order[end - 1]]
        members = order[begin:end] if end - begin == 1 else sorted(order[begin:end])
        pointed: dict[int, int] = {}
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= begin:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointed[before] = pointed.get(before, 0) + 1
        if pointed:
            most = max(pointed.values())
            by_count = [list(pointed)] if most == 1 else [[s for s, c in pointed.items() if c == number] for number in sorted(set(pointed.values()), reverse=True)]
            for moved in by_count:
                touched: dict[int, int] = {}
                for suffix in moved:
                    home = group[suffix]
                    last = home + held[home] - 1
                    held[home] -= 1
                    here, other = place[suffix], order[last]
                    order[here], order[last] = other, suffix
                    place[other], place[suffix] = here, last
                    touched[home] = touched.get(home, 0) + 1
                for suffix in moved:
                    home = group[suffix]
                    group[suffix] = home + held[home]
                for home, count in touched.items():
                    held[home + held[home]] = count
        end = begin

    free, done, out = list(range(size)), bytearray(size), [size - 1] + [0] * (size - 1)
    done[size - 1] = 1
    free[0] = 1
    for i in range(size):
        suffix = out[i] - 1
        while suffix >= 0 and not done[suffix]:
            done[suffix] = 1
            home = group[suffix]
            out[free[home]] = suffix
            free[home] += 1
            suffix = smaller[suffix]
    return np.array(out[1:], np.int64)
