"""The conditional random field against sums over all label sequences."""

import itertools

import numpy as np
import pyarrow as pa

from kibble.llm import language_id
from kibble.llm.language_id import Tagger, identify_languages, train_tagger


def test_posteriors_and_moves_match_all_label_sequences():
    random = np.random.default_rng(3)
    sizes = [4, 0, 1, 3]
    first = np.concatenate([[0], np.cumsum(sizes)])
    emissions, moves = random.normal(size=(first[-1], 3)), random.normal(size=(3, 3))
    posteriors, expected = np.zeros((first[-1], 3)), np.zeros((3, 3))
    for begin, size in zip(first, sizes):
        factors = {labels: np.exp(sum(emissions[begin + t, k] for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in itertools.pairwise(labels)))
                   for labels in itertools.product(range(3), repeat=size)}
        for labels, factor in factors.items():
            share = factor / sum(factors.values())
            for t, k in enumerate(labels):
                posteriors[begin + t, k] += share
            for a, b in itertools.pairwise(labels):
                expected[a, b] += share
    found = Tagger(list("abc"), None, moves).expectations(emissions, first)
    assert np.allclose(found[0], posteriors) and np.allclose(found[1], expected)
    assert np.allclose(Tagger(list("abc"), None, moves).posteriors(emissions, first), posteriors)


def test_switched_text_and_odd_rows(spark, monkeypatch):
    """The texts and columns are made up for this test."""
    monkeypatch.setattr(language_id, "STEPS", 60)
    english, german = "the house and the garden with this water ", "das haus und der garten mit diesem wasser "
    tagger = train_tagger(pa.array([f" {english * 20}", f" {german * 20}"]), np.array([0, 1]), ["en", "de"])
    rows = [(1, english * 3, "a"), (2, german * 3, "b"), (3, english + german, "c"), (4, None, "d"), (5, "12 !", "e"), (6, "", "f"), (1, english * 3, "a")]
    docs = spark.createDataFrame(rows, "id int, text string, _text string").withColumnRenamed("id", "_letters")
    got = {r._text: r for r in identify_languages(docs, tagger).collect()}
    assert [got[k].lang_pred for k in "abdef"] == ["en", "de", "und", "und", "und"]
    assert 0.3 < got["c"].word_shares["de"] < 0.7 and got["a"]._letters == 1
    assert identify_languages(docs.limit(0), tagger).count() == 0
