"""The training-text operators against plain Python on small made-up texts."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from kibble.llm import fingerprints, jaccard_join, language_id, license_scan, mixing, packing, suffix_dedup, textbytes, toxicity
from kibble.llm.embedding_join import near_vectors
from kibble.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, score string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: near and exact copies, short, empty and NULL ones, a long one, repeated rows."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6)))
    rows = [(1, None), (2, ""), (3, " \n "), (4, "One"), (5, "one"), (None, "all rights reserved")]
    for i in range(10, 40):
        base = [word() for _ in range(draw.choice([3, 30, 90]))]
        rows += [(i, " ".join(base)), (i + 100, " ".join(base[:-1] + [word()])), (i + 200, "X " + " ".join(base))]
    rows += [rows[-1], (500, " ".join(word() for _ in range(30000)))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in odd_texts], SCHEMA).repartition(3)


@given(st.lists(st.integers(0, 3), max_size=60))
@settings(max_examples=200, deadline=None)
def test_suffix_array_sorts_suffixes(letters):
    assert suffix_array(np.array(letters, int)).tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])


def test_only_chosen_texts_are_left_to_join(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (2, "a", 5), (None, "c", 7), (3, None, 42)], "id long, text string, text_key long")
    chosen = spark.createDataFrame([(1, 5), (None, 7)], "id long, text_key long")
    left = jaccard_join._only_chosen(rows, chosen)
    assert left.columns == rows.columns and set(map(tuple, left.collect())) == {(1, "a", 5), (None, "c", 7)}
    monkeypatch.setattr(jaccard_join, "MOST_CHOSEN", 1)
    assert jaccard_join._only_chosen(rows, chosen).count() == 5


@pytest.mark.parametrize("size, percent, tiles", [(3, 90, {}), (5, 80, {}), (5, 40, {"bitmap_tile": (3, 200), "set_tile": (2, 150)})])
def test_jaccard_classes_match_all_pairs(docs, odd_texts, size, percent, tiles):
    sets = []
    for i, text in odd_texts:
        w = words_of(text)
        sets.append(set(zip(*[w[k:] for k in range(size)])) if len(w) >= size else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    least = {r: min((odd_texts[k][0] for k in range(len(root)) if root[k] == r and odd_texts[k][0] is not None), default=None) for r in root}
    expected = Counter((i, len(s), least[r]) for (i, _), s, r in zip(odd_texts, sets, root))
    assert Counter(map(tuple, jaccard_join.jaccard_classes(docs, words=size, percent=percent, **tiles).collect())) == expected


def test_links_of_overlapping_sets_match_all_pairs():
    """Bitmaps alone lose no link, and add none once whole sets are compared."""
    draw = np.random.default_rng(5)
    pool = draw.integers(0, 1 << 62, 400).astype(np.uint64)
    sets = [np.unique(draw.choice(pool[: draw.integers(30, 400)], draw.integers(1, 300))) for _ in range(150)]
    sets += [np.unique(np.append(s[draw.random(len(s)) > 0.05], pool[0])) for s in sets]
    sizes = np.array([len(s) for s in sets])
    data, begins = jaccard_join.make_bitmaps(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)]))
    bitmaps = [data[a:b].tobytes() for a, b in zip(begins, begins[1:])]

    def classes(links):
        root = np.arange(len(sets))
        for a, b in links:
            root[root == root[a]] = root[b]
        return [frozenset(np.flatnonzero(root == r)) for r in root]

    common = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    exact = classes(zip(*np.nonzero(linked)))
    assert classes(jaccard_join.link_sets(sizes, bitmaps, np.zeros(len(sets)), 80, sets)) == exact
    assert all(a >= b for a, b in zip(classes(jaccard_join.link_sets(sizes, bitmaps, np.zeros(len(sets)), 80)), exact))


def test_repeats_match_all_windows(docs, odd_texts):
    data = [(t or "").encode() for _, t in odd_texts]
    seen = Counter(t[p : p + 200] for t in data for p in range(len(t) - 199))
    expected = Counter()
    for (i, _), t in zip(odd_texts, data):
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 199):
            if seen[t[p : p + 200]] > 1:
                gone[p : p + 200] = True
        expected[i, len(t), int(gone.sum()), np.frombuffer(t, np.uint8)[~gone].tobytes()] += 1
    got = suffix_dedup.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept_bytes").collect()
    assert Counter((r[0], r[1], r[2], bytes(r[3])) for r in got) == expected
    assert sum(n for (_, _, gone, _), n in expected.items() if gone)


def test_large_groups_of_contexts_are_compared_between_parts(spark, monkeypatch):
    """Many texts share passages of many lengths around one line, in more contexts than one part holds."""
    monkeypatch.setattr(suffix_dedup, "GROUP", 16)
    draw = random.Random(5)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    line, before, after = letters(70), [letters(150) for _ in range(9)], [letters(150) for _ in range(9)]
    texts = []
    for _ in range(600):
        left, right = draw.choice(before)[draw.randint(0, 150):], draw.choice(after)[: draw.randint(0, 150)]
        texts.append(letters(150) + left + line + right + letters(150))
    seen = Counter(t[p : p + 200] for t in texts for p in range(len(t) - 199))
    expected = {}
    for i, t in enumerate(texts):
        gone = set().union(*(range(p, p + 200) for p in range(len(t) - 199) if seen[t[p : p + 200]] > 1))
        expected[i] = "".join(c for p, c in enumerate(t) if p not in gone)
    rows = suffix_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.text for r in rows} == expected
    assert sum(r.n_removed > 0 for r in rows) > 100


def test_functions_are_sent_without_kept_values():
    assert len(textbytes.SpanHasher(np.zeros(9, np.uint8))(np.array([0]), np.array([9]))) == 1
    assert len(cloudpickle.dumps(textbytes.SpanHasher)) < 100_000


def test_contexts_of_a_long_text_take_little_memory():
    """Every window of a long text is listed once, in memory that does not grow with the text."""
    text = np.random.default_rng(4).integers(97, 123, 3_000_000).astype(np.uint8).tobytes().decode()
    batch = pa.record_batch({"id": [1], "text_key": [2], "text": [text]})
    windows = np.zeros(len(text) - 199, int)
    tracemalloc.start()
    for found in suffix_dedup._list_contexts(iter([batch])):
        for begin, length in zip(found["begin"].to_pylist(), found["length"].to_pylist()):
            windows[begin : begin + length - 199] += 1
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (windows == 1).all()
    assert peak < 100e6


def test_packing_loses_no_token(docs, odd_texts):
    encode = packing.Encoder(packing.rank_file())
    expected = Counter((i, encode(t or "") + b"\1\0\0\0") for i, t in odd_texts)
    limits = packing.Limits(tokens=64, segments=5, loss_tokens=64)
    pieces = packing.pack(docs, packing.rank_file(), limits=limits).collect()
    assert sum(p.length for p in pieces) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sum(q.length for q in sequences.get(p.sequence_id, []))
        sequences.setdefault(p.sequence_id, []).append(p)
    assert all(sum(p.length for p in s) <= 64 and len(s) <= 5 for s in sequences.values())
    once = [i for i, n in Counter(i for i, _ in odd_texts).items() if n == 1]
    joined = {i: b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)) for i in once}
    assert all((i, ids) in expected for i, ids in joined.items())


def test_near_vectors_match_all_pairs(spark):
    random_vectors = np.random.default_rng(1)
    centres = random_vectors.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + random_vectors.normal(size=8) * 0.15).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = np.array([v for _, v in rows[:320]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    assert [got[i].n_links for i in range(320)] == (near.sum(axis=1) - 1).tolist()
    label = np.arange(320)
    for _ in range(320):
        label = np.where(near, label, 999).min(axis=1)
    assert [got[i].component_id for i in range(320)] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903))


def test_licence_places(docs, spark):
    texts = ["CC-BY 4.0, all Rights  reserved", "Licensed under the GNU General Public License, version 2.", None, "ball rights reserved"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    base = [[(d.label, d.first_word) for d in r.detections if d.priority == license_scan.BASE_PRIORITY] for r in rows]
    assert base == [[("cc-by", 0), ("reserved", 4)], [("gpl", 4)], [], []]
    assert "gpl-2" in {d.label for d in rows[1].detections if not d.suppressed}
    assert license_scan.scan_licenses(docs).count() == docs.count()


def test_fingerprints_of_equal_texts_are_equal(docs):
    by_text = {}
    rows = fingerprints.fingerprint_with_edits(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert len(rows) == len(docs.collect())


def test_models_learn_held_out_texts(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    known = {r.doc_id: r.lang for r in docs.collect()}
    found = [r for r in language_id.identify_documents(spark, medium).collect() if r.held_out]
    assert np.mean([known[r.doc_id] == r.lang_pred for r in found]) > 0.97
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    scored = [r for r in toxicity.score_documents(spark, medium).collect() if r.held_out and r.doc_id in toxic]
    assert np.mean([r.predicted == toxic[r.doc_id] for r in scored]) > 0.92
    assert [r.score for r in scored if toxic[r.doc_id]] > [0.0]


def test_rates_meet_targets(spark):
    rows = [(i % 50, [i % 10 / 9, 1 - i % 10 / 9]) for i in range(500)]
    table = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    got = table.withColumn("rate", mixing.fit_rates(table, {0: 1.2, 1: 0.7})).collect()
    for k, target in enumerate((1.2, 0.7)):
        assert sum(r.tokens * r.posterior[k] * r.rate for r in got) == pytest.approx(target * sum(r.tokens * r.posterior[k] for r in got), rel=1e-2)
    assert min(r.rate for r in got) >= 0
