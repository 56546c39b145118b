import random

from rows import no_documents, odd_documents

from fraudmart.llm.decontaminate import contaminated, shingles, words_of


def test_matches_comparing_every_item_with_every_document(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    items = [words(rng.choice([3, 5, 9, 30, 120])) for _ in range(40)]
    texts = []
    for i in range(120):
        item = list(items[i % 40])
        if i % 3 == 1:
            item[rng.randrange(len(item))] = "changed"
        texts.append(" ".join(words(rng.randrange(400)) + item + words(50)).capitalize() + "!")
    docs = odd_documents(spark, texts)
    rows = [(i, " ".join(w)) for i, w in enumerate(items)] + [(3, " ".join(items[3])), (90, None), (91, "?!")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    expected = set()
    for doc in docs.collect():
        own = words_of(doc.text)
        for i, item in enumerate(items):
            wanted = shingles(item)
            if len(wanted & shingles(own, min(5, len(item)))) >= 0.8 * len(wanted):
                expected.add((doc.doc_id, i))
    for block_chars in (10**6, 500):
        found = contaminated(docs, benchmark, block_chars=block_chars)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(expected)
    assert len(expected) > 80


def test_no_items_and_no_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(odd_documents(spark), none).count() == 0
    assert contaminated(no_documents(spark), none).count() == 0
