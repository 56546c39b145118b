import pytest
from rows import SCHEMA, no_documents

import corpus_pipeline

ITEM = "which of these seven made up words is the right answer to the question"


def run(spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA) if rows else no_documents(spark)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_each_stage_drops_its_documents(spark, tmp_path):
    long = [f"word{i}" for i in range(600)]
    texts = [
        None, "123 !?", "a clean text of its own", "a clean  text of its own", " ".join(long), " ".join([*long[:-1], "other"]),
        f"before {ITEM.upper()}! after", "another clean text with other words",
    ]
    rows = [(i, t, "en", "s", "x", None, 1) for i, t in enumerate(texts)]
    assert run(spark, tmp_path, rows) == {3, 4, 7}


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_labels_are_kept(spark, tmp_path, lang):
    texts = [None, "", "123 !?", "a clean text of its own", "это другой текст"]
    assert run(spark, tmp_path, [(i, t, lang, "s", "x", None, 1) for i, t in enumerate(texts)]) == {3, 4}


def test_repeated_null_and_shared_ids(spark, tmp_path):
    long = " ".join(f"word{i}" for i in range(600))
    rows = [
        (1, "sent twice"), (1, "sent twice"), (1, "sent  twice"), (0, "shared by two"), (1, "shared by two"),
        (None, "no id but a text"), (None, "no id but a text"), (None, "another text without id"),
        (5, long), (5, f"{long} end"), (6, "a text"), (6, "and a different one"),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", "x", None, 1) for i, t in rows], SCHEMA).repartition(3)
    unique = corpus_pipeline.one_of_equal_texts(spark, docs, "").checkpoint()
    assert unique.columns == docs.columns
    expected = [(1, "sent  twice"), (0, "shared by two"), rows[5], *rows[7:]]
    assert sorted(((r.doc_id, r.text) for r in unique.collect()), key=str) == sorted(expected, key=str)
    left = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_similar_texts(spark, unique, "").collect()]
    assert len(left) == len(expected) - 1 and len({t for _, t in left if t.startswith(long)}) == 1
    assert set(left) < set(expected)


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, []) == set()
