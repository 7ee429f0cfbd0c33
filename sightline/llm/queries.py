"""Corpus jobs over a folder of tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm import bpe, exact_dedup, license_scan, minhash, quality_model, quality_rules, simhash, source_mix, suffix_dedup, warc
from sightline.sources.tables import read_table


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.license_labels(read_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that stand elsewhere too."""
    left = suffix_dedup.cut_repeats(read_table(spark, folder, "documents"), min_length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return exact_dedup.find_copies(read_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when each document is trained on, by first training position; documents left out come last."""
    mixed = source_mix.mix_sources(read_table(spark, folder, "documents"))
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality_model.score_quality(docs, quality_model.train(docs, read_table(spark, folder, "labels")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written as WARC archives and read back."""
    return warc.archive_round_trip(read_table(spark, folder, "pages"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with at least 85 % of their five-word shingles in common, and which of them stays."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=5, percent=85)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.token_digests(read_table(spark, folder, "documents"), ranks_path())
