import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F
from rows import no_documents, odd_documents

from fraudmart.llm.exact_dedup import exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", "", r.text or "")].append(r)
    out = set()
    for content, members in groups.items():
        keep = min(members, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        digest = hashlib.sha256(content.encode()).hexdigest()
        out |= {(r.doc_id, keep, len(members), r.doc_id == keep, digest) for r in members}
    return out


TEXTS = ["a b", "ab", "a  b", " ab\n", "a b", "\U0001f600 x", "\U0001f600x", *["copy of many"] * 50, *["copy of  many"] * 3]


def test_matches_plain_grouping(spark):
    docs = odd_documents(spark, TEXTS).repartition(7)
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected(docs.collect())


def test_texts_with_equal_digests_stay_apart(spark):
    docs = odd_documents(spark, TEXTS)
    found = exact_duplicates(docs, digest=lambda content: F.lit("same")).collect()
    assert {tuple(r)[:4] for r in found} == {r[:4] for r in expected(docs.collect())}


def test_repeated_ids_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y"), (-5, "z"), (3, "z")], "doc_id long, text string")
    found = sorted((tuple(r)[:4] for r in exact_duplicates(docs).collect()), key=str)
    assert found == sorted(
        [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True), (-5, -5, 2, True), (3, -5, 2, False)], key=str
    )
    assert exact_duplicates(no_documents(spark)).count() == 0
