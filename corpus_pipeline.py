"""Prepare a text corpus in stages, each over all that the one before kept.

Run ``run(spark, folder)`` on a folder with ``documents``, ``labels`` and
``benchmark`` tables. Every stage's result is written to the shared
checkpoint folder and read again, so a later stage never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import decontamination, language_id, quality_classifier, sentencepiece_trie, simhash
from terrace.llm.tables import read, stored, tokenizer_file


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.with_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under one half."""
    return quality_classifier.of_quality(docs, read(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_passages(docs, read(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its SentencePiece ids, and tell in round_trip whether they give it back."""
    coded = sentencepiece_trie.checked(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    others = [name for name in docs.columns if name not in ("text", "ids", "round_trip")]
    return docs.select(*others, coded.alias("coded")).select(*others, "coded.ids", "coded.round_trip")


STAGES = [
    ("language", recognised_language),
    ("quality", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("piece ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
