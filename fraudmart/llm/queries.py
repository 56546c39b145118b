"""The text operators applied to the tables of a data folder.

Every function takes (spark, folder), reads its whole table and returns the result
of the operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, white space aside."""
    from fraudmart.llm.exact_dedup import exact_duplicates as find

    return find(table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    from fraudmart.llm.simhash import near_duplicates as find

    return find(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a training sequence."""
    from fraudmart.llm.tokens import prefix_tokens

    tokens = F.element_at("prefix_tokens", -1).cast("long")
    return prefix_tokens(table(spark, folder, "documents"), _tokenizer()).select(
        "doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    from fraudmart.llm.packing import pack

    return pack(table(spark, folder, "documents"), _tokenizer())


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    from fraudmart.llm.language import language_of, learn_languages

    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_of(F.col("text"), learn_languages(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur inside documents."""
    from fraudmart.llm.decontaminate import contaminated

    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of spans, separated by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def _span_report(found: DataFrame, kinds: tuple[str, ...], known: bool = False) -> DataFrame:
    """Counts and digest of the spans of ``kinds``, then all spans. With ``known`` only
    spans that are marked so are counted."""

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*wanted) & (s.known if known else F.lit(True)))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    digest = F.sha2(_joined(of(*kinds)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _joined(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    from fraudmart.llm.secrets import find_secrets

    return _span_report(find_secrets(table(spark, folder, "documents")), ("assign", "access", "hex"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    from fraudmart.llm.repeats import without_repeats

    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl: host rules first, the URL language models for the rest."""
    from fraudmart.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

    rules = [
        Rule(ALLOW, "com"),
        Rule(BLOCK, "example.com", "/en/"),
        Rule(ALLOW, "www.example.com", "/en/"),
        Rule(BLOCK, "net", "/es/"),
        Rule(BLOCK, "net", "/fr/"),
    ]
    return judge_urls(table(spark, folder, "pages"), rules)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    from fraudmart.llm.personal_data import KINDS, find_personal_data, learn

    docs = table(spark, folder, "documents")
    return _span_report(find_personal_data(docs, learn(docs)), KINDS, known=True)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the four fifths that are not held out."""
    from fraudmart.llm.toxicity import learn, score_texts

    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_texts(docs, learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual
    each link between their ids is."""
    from fraudmart.llm.alignment import align, with_link_counts
    from fraudmart.llm.common import stored

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(align(table(spark, folder, "documents"), *paths).withColumn("groups_sha256", digest).drop("groups"))
    found = with_link_counts(aligned, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
