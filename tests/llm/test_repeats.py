import random

import pytest
from rows import no_documents, odd_documents

from fraudmart.llm.repeats import without_repeats


def plain(rows, window):
    """Every window of every document in a dictionary."""
    first, out = {}, {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        words = (r.text or "").split()
        for i in range(len(words) - window + 1):
            first.setdefault(tuple(words[i : i + window]), r.doc_id)
    for r in rows:
        words, gone = (r.text or "").split(), set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < r.doc_id:
                gone.update(range(i, i + window))
        out[r.doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("seed,window,gram", [(0, 50, 8), (1, 50, 8), (2, 12, 4), (3, 12, 2)])
def test_matches_a_dictionary_of_all_windows(spark, seed, window, gram):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(30 if seed > 1 else 500)]
    words = lambda n: rng.choices(vocabulary, k=n)
    shared, texts = [words(rng.randrange(window - 2, 3 * window)) for _ in range(6)], []
    for _ in range(70):
        text = words(rng.randrange(90))
        for _ in range(rng.randrange(4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            text += passage[rng.randrange(3) :] + words(rng.randrange(20))
        texts.append(" ".join(text))
    docs = odd_documents(spark, texts + texts[:5]).repartition(6)
    found = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in without_repeats(docs, window, gram).collect()}
    assert found == plain(docs.collect(), window)


def test_repeated_and_missing_ids(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in without_repeats(docs).collect()) == [("1", 0), ("1", 0), ("2", 60), ("None", 0)]
    assert without_repeats(no_documents(spark)).count() == 0
