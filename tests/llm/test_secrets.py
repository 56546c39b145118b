"""All credentials in this file are made up for the tests."""

import random
from collections import Counter
from math import log2

from rows import no_documents, odd_documents

from fraudmart.llm.secrets import find_secrets, highest_entropy, secrets


def found(text):
    return [(kind, text[a:b]) for a, b, kind in secrets(text)]


def test_known_forms():
    assert found('Token = "abcdef" apikey:12345 API_KEY=12345-6') == [("assign", 'Token = "abcdef'), ("assign", "API_KEY=12345-6")]
    assert found("AKIA" + "B7" * 8 + " AKIA" + "B" * 15) == [("access", "AKIA" + "B7" * 8)]
    assert found("é" + "0a1b" * 6 + "g" + "abc" * 7) == [("hex", "0a1b" * 6)]
    assert found("paſſword=abcdefgh") == []


def test_random_strings_but_not_names():
    assert found("key zT9qLm2XvB7nKd4RwYp8 end") == [("random", "zT9qLm2XvB7nKd4RwYp8")]
    for text in ("internationalization-2024-report", "11111111111111111111", "123e4567-e89b-12d3-a456-426614174000", "4" * 22):
        assert found(text) == []


def test_very_long_strings_and_lists():
    assert found("z" * 1_000_000) == []
    # 400,000 characters of hexadecimal strings, each told apart from random ones.
    assert len(found(" ".join(["0a1b2c3d" * 4] * 12_000))) == 12_000


def test_entropy_matches_counting_each_window():
    rng = random.Random(5)
    for _ in range(200):
        text = "".join(rng.choices("ab01xyzQ", k=rng.randrange(1, 60)))
        windows = [text[i : i + 20] for i in range(max(len(text) - 19, 1))]
        plain = max(-sum(n / len(w) * log2(n / len(w)) for n in Counter(w).values()) for w in windows)
        assert abs(highest_entropy(text) - plain) < 1e-9


def test_documents(spark):
    docs = odd_documents(spark, ["secret: hunter2hunter2"])
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(docs).collect()}
    assert spans == {r.doc_id: [] for r in docs.collect()} | {8: [("assign", 0, 22)]}
    assert find_secrets(no_documents(spark)).count() == 0
