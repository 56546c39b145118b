"""From raw documents to packed training sequences.

Each stage works on what the stage before it kept, is written as Parquet and read
again, so a stage that fails is run again alone. All but the last return the columns of
``documents``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudmart.llm.common import checkpoint_folder, text_or_empty
from fraudmart.llm.decontaminate import items_inside
from fraudmart.llm.exact_dedup import SPACE, exact_duplicates, sha256
from fraudmart.llm.language import UNKNOWN, has_letter, language_of, learn_languages
from fraudmart.llm.packing import pack
from fraudmart.llm.simhash import near_duplicates


def _name(digest: Column) -> Column:
    """Names a document by content and id, as ids may be null or shared by several texts."""
    return F.concat_ws(" ", digest, F.col("doc_id").cast("string"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: no text, or not one letter.

    All others stay, also where no document has a label to learn languages from."""
    learned = learn_languages(docs)
    if not learned:
        return docs.where(has_letter(F.col("text")))
    return docs.where(language_of(F.col("text"), learned)["lang"] != UNKNOWN)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts, also of rows that repeat an id."""
    chosen = exact_duplicates(docs).where("kept").select(_name(F.col("digest")).alias("_name"))
    named = docs.withColumn("_name", _name(sha256(F.regexp_replace(text_or_empty(), SPACE, ""))))
    longest_first = Window.partitionBy("_name").orderBy(F.length("text").desc(), "text")
    once = named.withColumn("_place", F.row_number().over(longest_first)).where("_place = 1")
    return once.join(chosen, "_name", "left_semi").select(docs.columns)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Groups are made of hashes of id and text, so that different texts with one id, or
    without any, are told apart. Rows that repeat both are to be dropped before."""
    named = docs.withColumn("_name", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    groups = near_duplicates(named.select(F.col("_name").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_name"))
    chosen = (
        named.select("_name", "doc_id")
        .join(groups.select(F.col("doc_id").alias("_name"), "component_id"), "_name")
        .groupBy("component_id")
        .agg(first.alias("first"))
        .select("first._name")
    )
    return named.join(chosen, "_name", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(F.size(items_inside(F.col("text"), items)) == 0)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what they keep lies in the checkpoint folder."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{step}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
