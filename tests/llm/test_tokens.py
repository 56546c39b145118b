import os
from array import array
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import no_documents, odd_documents
from tokenizers import Tokenizer

from fraudmart.llm import tokens
from pyspark.sql import functions as F

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["There's naïve café, isn't it?!", "a<|endoftext|>b <|endoftext", "İstanbul ÉE éx", "日本語 12345", "\U0001f600 ok\xa0there\x1cnow"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def counter():
    return tokens.PrefixCounts(PATH)


@settings(max_examples=300, deadline=None)
@given(word=st.text(st.one_of(st.sampled_from("thein'sré!<|>7"), st.characters(exclude_categories=["Cs", "Zs"])), min_size=1, max_size=14))
def test_prefixes_of_words_match_encoding_each(word, library, counter):
    for part in word.encode().split():
        part = part.decode()
        expected = [len(library.encode(part[:i], add_special_tokens=False).ids) for i in range(1, len(part) + 1)]
        assert counter.word(part) == expected
        assert list(accumulate(array("i", counter.steps([part])[0]))) == expected


@pytest.mark.parametrize("word", ["theinthere" * 30, "été" * 40 + "7in", "ing-" * 3 + "!" * 70])
def test_long_runs_of_letters(word, library, counter):
    expected = [len(library.encode(word[:i], add_special_tokens=False).ids) for i in range(1, len(word) + 1)]
    assert list(accumulate(array("i", counter.steps([word])[0]))) == expected


def test_every_prefix_of_every_text(spark, library):
    docs = odd_documents(spark, TEXTS)
    found = {r.doc_id: r for r in tokens.prefix_tokens(docs, PATH).collect()}
    for row in docs.collect():
        text, prefix = row.text or "", found[row.doc_id].prefix_tokens
        assert found[row.doc_id].n_bytes == len(text.encode()) and len(prefix) == len(text) + 1
        for i in range(0, len(text) + 1, max(1, len(text) // 40)):
            assert prefix[i] == len(library.encode(text[:i], add_special_tokens=False).ids)
    assert tokens.prefix_tokens(no_documents(spark), PATH).count() == 0


def test_questions_about_prefixes(spark):
    counts = spark.createDataFrame([([0, 1, 1, 3, 2, 4],)], "p array<int>")
    p = F.col("p")
    row = counts.select(
        tokens.tokens_within(p, 3), tokens.tokens_within(p, 99), tokens.longest_prefix(p, 2), tokens.longest_prefix(p, 0)
    ).first()
    assert tuple(row) == (3, 4, 4, 0)
