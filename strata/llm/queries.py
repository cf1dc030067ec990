"""Corpus jobs: each applies one operator to its whole table and returns the full result.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    bpe,
    exact_dedup,
    language,
    line_templates,
    minhash,
    mixing,
    resampling,
    simhash,
    substrings,
    suffixes,
    token_counts,
    vector_codes,
    vectors,
)
from strata.llm.common import with_modest_batches


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return with_modest_batches(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, white space aside, and which copy stays."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_documents(documents, f"{folder}/word_bpe_49k.json")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: four-word shingles, fingerprints within four bits."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1 in turn, takes of every document."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"), weights=(5, 2, 1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    documents = _table(spark, tables_dir, "documents")
    predicted = language.identified(F.col("text"), language.learn(documents)).alias("predicted")
    return documents.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), predicted).select(
        "doc_id", "held_out", "predicted.*"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors, by integer inner product, of every fiftieth embedding."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return vectors.nearest(embeddings.where(F.col("vec_id") % 50 == 0), embeddings, k=5, scale=256)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier in the corpus."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.without_repeats(documents, window=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def unigram_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the unigram scores of a SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens = token_counts.token_count(spark, F.col("text"), f"{folder}/piece_bpe_32k.model")
    return _table(spark, tables_dir, "documents").select("doc_id", tokens.alias("n_tokens"))


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without lines whose template recurs across the corpus."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.without_recurring_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents share passages of 50 words or more with another place in the corpus."""
    return suffixes.repeated_passages(_table(spark, tables_dir, "documents"), least_words=50)


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resampled(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=25)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=5, percent=85)


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error that this leaves."""
    return vector_codes.compressed(_table(spark, tables_dir, "embeddings"), parts=4, entries=256, rounds=4, scale=1024)
