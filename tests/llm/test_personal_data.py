"""All addresses and numbers in this file are made up for the tests."""

import random

import numpy as np
from rows import no_documents, odd_documents

from fraudmart.llm import tagger
from fraudmart.llm.personal_data import find_personal_data, known_forms, learn


def found(text):
    return [(kind, text[a:b]) for a, b, kind in known_forms(text)]


def test_known_forms():
    assert found("é a.b@c-d.example.com. x@y @z.de a@b.c%d@e.f") == [("email", "a.b@c-d.example.com"), ("email", "a@b.c"), ("email", "%d@e.f")]
    assert found("10.0.0.255 256.1.1.1 1.2.3.4.5") == [("ip", "10.0.0.255"), ("ip", "1.2.3.4")]
    assert found("4111 1111-1111 1111, 4111111111111112") == [("card", "4111 1111-1111 1111")]
    assert found("+1 (555) 010-9999 +12 345") == [("phone", "+1 (555) 010-9999")]
    assert known_forms("a" * 200_000 + "1" * 200_000) == []


def test_slopes_match_small_changes():
    rng = np.random.default_rng(1)
    weights = {k: w.astype(np.float64) for k, w in tagger.new_weights(5, 3, 4).items()}
    text, tags = rng.integers(0, 5, (6, 3)), rng.integers(0, 3, (6, 3))
    _, slopes = tagger.loss_and_slopes(weights, text, tags)
    for name, w in weights.items():
        at = tuple(rng.integers(0, n) for n in w.shape)
        ends = []
        for step in (1e-2, -1e-2):
            changed = w.copy()
            changed[at] += step
            ends.append(tagger.loss_and_slopes(weights | {name: changed}, text, tags)[0])
        assert abs((ends[0] - ends[1]) / 2e-2 - slopes[name][at]) < 2e-3


def test_tagger_adds_forms_without_a_pattern(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 9)))
    words = lambda n: " ".join(word() for _ in range(n))
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"{words(30)} +1 {number()} {words(20)} {word()}@{word()}.com {words(4)}, {rng.randrange(99)}" for _ in range(300)]
    weights = learn(odd_documents(spark, texts))
    unseen = [f"{words(rng.randrange(40))} {number()} {words(9)}" for _ in range(40)] + [words(60) + " 2024, 17." for _ in range(40)]
    docs = odd_documents(spark, unseen)
    spans = {r.doc_id: r.spans for r in find_personal_data(docs, weights).collect()}
    assert sum(any(s.kind == "phone" for s in spans[i]) for i in range(8, 48)) >= 20
    assert all(not spans[i] for i in [*range(8), *range(48, 88)])
    assert not any(s.known for i in spans for s in spans[i])
    both = odd_documents(spark, [f"{words(9)} a@b.com {words(9)} {number()} {words(9)} {number()}"])
    found = [s for r in find_personal_data(both, weights).collect() for s in r.spans]
    assert [(s.kind, s.known) for s in found][:1] == [("email", True)] and not any(s.known for s in found[1:])


def test_nothing_to_learn_from(spark):
    assert learn(odd_documents(spark)) is None
    assert find_personal_data(no_documents(spark), None).count() == 0
