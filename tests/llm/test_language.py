import random

import numpy as np
from pyspark.sql import functions as F
from rows import no_documents, odd_documents

from fraudmart.llm.language import language_of, learn_languages, text_vector

#: Made-up words with the letters that three languages use.
WORDS = {"xa": "the and with thing other that".split(), "xb": "für nicht schön auch über jäger".split(), "xc": "это как не было время".split()}


def texts(seed, n):
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(words, k=12))) for lang, words in WORDS.items() for _ in range(n)]


def test_held_out_texts_are_recognised(spark):
    labelled = spark.createDataFrame([*texts(1, 40), (None, "ignored"), ("xa", None), ("xb", "123")], "lang string, text string")
    prototypes = learn_languages(labelled)
    assert list(prototypes) == ["xa", "xb", "xc"]
    unseen = spark.createDataFrame(texts(2, 30), "lang string, text string")
    found = unseen.select("lang", language_of(F.col("text"), prototypes).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 < r.found.score <= 1 for r in found)

    odd = {r.doc_id: r.found for r in odd_documents(spark, ["123 !?", "ß", "½ ² Ⅷ"]).select("doc_id", language_of(F.col("text"), prototypes).alias("found")).collect()}
    assert all(tuple(odd[i]) == ("und", 0.0) for i in (0, 1, 2, 8, 10))
    assert odd[5].lang in WORDS and odd[9].lang in WORDS


def test_rare_languages_are_learned_from_all_their_texts(spark):
    common = [("xa", f"the thing number {'abcdefghij'[i % 10]} and {i}") for i in range(3000)]
    rare = [row for row in texts(3, 5) if row[0] != "xa"]
    learned = learn_languages(spark.createDataFrame(common + rare, "lang string, text string"), rows=10)
    alone = learn_languages(spark.createDataFrame(rare, "lang string, text string"))
    assert list(learned) == ["xa", "xb", "xc"]
    assert all(np.allclose(learned[lang], alone[lang], atol=1e-5) for lang in alone)


def test_one_text_repeated_often_is_learned(spark):
    rows = [(lang, words[0]) for lang, words in WORDS.items() for _ in range(500)]
    assert list(learn_languages(spark.createDataFrame(rows, "lang string, text string"), rows=1)) == list(WORDS)


def test_every_text_is_learned_from(spark):
    # More texts than any sample would take; the last letters are in a single one.
    rows = spark.range(30_000).selectExpr("'xa' lang", "if(id = 29999, repeat('qzj ', 50000), 'the thing') text")
    alone = text_vector("the thing") / np.linalg.norm(text_vector("the thing")) * 29_999
    odd = text_vector("qzj " * 50_000)
    expected = alone + odd / np.linalg.norm(odd)
    assert np.allclose(learn_languages(rows)["xa"], expected / np.linalg.norm(expected), atol=1e-6)


def test_number_signs_part_words():
    assert np.array_equal(text_vector("ab½cd Ⅷ_9 𐅀ef"), text_vector("ab cd ef"))


def test_nothing_to_learn_from(spark):
    assert learn_languages(no_documents(spark)) == {}
    found = odd_documents(spark).select(language_of(F.col("text"), {}).alias("f")).collect()
    assert {tuple(r.f) for r in found} == {("und", 0.0)}
