"""Secrets and trigram queries against Python's regular expressions."""

import hashlib
import random
import re

import pytest

from kibble.llm.secret_scan import RULES, find_document_secrets, scan_secrets
from kibble.llm.trigrams import rarest, required_trigrams

# Credentials made up for these tests.
FAKES = ["password: hunter22", "api_key='abc'", "Token = secret=abcdefgh", "AKIA" + "Z9" * 9, "0af" * 9, "ghp_" + "a1B2" * 9, "xoxb-123456-abcdef",
         "-----BEGIN RSA PRIVATE KEY-----", "mysql://root:pass@host/db", "eyJhbGciOi.eyJzdWIiOiIx.abcdefghijk", "SK" + "0a" * 16, "sk_live_" + "x9" * 9,
         "Authorization: Bearer " + "q7" * 12, "123456789:AA" + "b-" * 16 + "c", "PASSWD==abcdef", "secret token:abcdefgh", "key-" + "0b" * 16]


def spans_by_python(text):
    found = [(m.start(), n, r.kind, m.end()) for n, r in enumerate(RULES) for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    words = ["pass", "é", "word", "the key", "\U0001F511", "token", "-", "\n", "deadbeef"]
    made = [" ".join(draw.choice(FAKES if draw.random() < 0.2 else words) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", *FAKES, *made, made[0], made[0], "token:abcdef " * 3000]


def test_spans_match_python(spark, texts):
    docs = spark.createDataFrame([(i, t, "mine", "also") for i, t in enumerate(texts)], "doc_id long, text string, key string, found string").repartition(3)
    got = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].secrets] == spans_by_python(text)
        assert (got[i].text, got[i].key, got[i].found) == (text, "mine", "also")


@pytest.mark.parametrize("rule", RULES, ids=[r.kind for r in RULES])
def test_matches_hold_required_trigrams(rule, texts):
    for text in texts:
        if text and re.search(rule.pattern, text):
            for query in (required_trigrams(rule.pattern), rarest(required_trigrams(rule.pattern))):
                assert any(all(gram in text.lower() for gram in grams) for grams in query)


def test_only_rules_without_fixed_text_scan_everything():
    assert [r.kind for r in RULES if frozenset() in required_trigrams(r.pattern)] == ["hex", "twilio"]


def test_documents(spark, tmp_path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in find_document_secrets(spark, str(tmp_path)).collect():
        spans = spans_by_python(texts[row.doc_id])
        base = [s for s in spans if s[0] in ("assign", "access", "hex")]
        assert row.spans == ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in base).encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[0] == k for s in base) for k in ("assign", "access", "hex"))


def test_empty_table(spark):
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
