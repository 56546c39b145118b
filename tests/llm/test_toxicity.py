import random

import numpy as np
import pytest
from rows import no_documents, odd_documents

from fraudmart.llm import toxicity as X

#: Made-up words; the last ones of each language stand for insults.
WORDS = {"": ["".join(p) for p in zip("abcdefghijklmnop" * 4, "oeuia" * 13, "tnrsl" * 13)], "ä": [f"{a}ä{b}" for a in "bdfgklmn" for b in "nrst"]}
INSULTS = {"": ["zog", "zug"], "ä": ["zäg", "zäk"]}


def texts(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        kind, toxic = rng.choice(["", "ä"]), i % 2
        words = rng.choices(WORDS[kind], k=rng.randrange(20, 200))
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS[kind]).capitalize()
        yield i, " ".join(words) + ".", toxic


@pytest.fixture(scope="module")
def network(spark):
    rows = list(texts(1, 400)) + [(900, None, 1), (901, "", 0), (902, "one", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y, 0) for i, _, y in rows] + [(None, 1, 0), (5000, 0, 0)], "doc_id long, toxic int, text int")
    return X.learn(docs, labels)


def test_held_out_texts(network):
    found = [(toxic, X.score(network, text) >= 0.5) for _, text, toxic in texts(2, 400)]
    assert np.mean([a == b for a, b in found]) > 0.97
    assert set(network.thresholds) == {"", "ä"}


def test_one_insult_in_a_very_long_text(network):
    clean = " ".join(random.Random(3).choices(WORDS[""], k=200_000))
    assert len(clean) > 2 * X.SLICE
    assert X.score(network, clean) < 0.5 <= X.score(network, clean + " zog zug")


def test_odd_documents(spark, network):
    docs = odd_documents(spark, ["zog zug"])
    found = {r.doc_id: r.score for r in X.score_texts(docs, network).collect()}
    assert len(found) == docs.count() and found[8] >= 0.5 and all(0 <= s < 0.5 for i, s in found.items() if i != 8)
    assert found[0] == found[1] and found[3] == found[4]
    assert {r.score for r in X.score_texts(docs, None).collect()} == {0.0}
    assert X.score_texts(no_documents(spark), network).count() == 0
    assert X.learn(no_documents(spark), spark.createDataFrame([], "doc_id long, toxic int")) is None


def test_threshold_separates():
    assert X.best_threshold(np.array([3.0, 0.0, 1.0, 5.0]), np.array([1, 0, 0, 1])) == 2


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    # One made-up insult is only in very long texts, among more texts than one task reads.
    monkeypatch.setattr(X, "TASK_TEXTS", 100)
    rows = list(texts(5, 600))
    filler = " ".join(random.Random(6).choices(WORDS[""], k=15_000))
    rows += [(1000 + i, f"{filler} {i}" + " zeg" * (i % 2), i % 2) for i in range(60)]
    assert len(filler) > 30_000
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    net = X.learn(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    clean = " ".join(WORDS[""][:30])
    assert X.score(net, clean) < 0.5 <= X.score(net, clean + " zeg")
    assert np.mean([(X.score(net, text) >= 0.5) == toxic for _, text, toxic in texts(7, 400)]) > 0.97


def test_labels_are_not_sent_to_every_executor(spark):
    docs = spark.createDataFrame([(1, "a"), (2, ""), (3, None), (4, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, None)], "doc_id long, toxic int")
    found = X.labelled_texts(docs, labels)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, "a", 1)]
