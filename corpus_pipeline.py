"""From raw documents to token ids: the corpus pipeline.

    language        drop documents without a recognisable language
    exact copies    keep one of the texts that are equal but for white space
    near copies     keep one document of each group of near copies
    source mix      bring the sources to their target weights, in blocks of words
    token ids       encode the mix, and decode it again

``STAGES`` lists the stages. Each takes ``(spark, docs, tables_dir)`` and works on
all that the one before it kept; all but the last return the columns of
``documents``. ``run`` writes each stage's result below the shared folder of the
cluster and reads it again, so a lost executor costs a stage some tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, exact_dedup, language, mixing, simhash
from strata.llm.common import with_modest_batches
from strata.session import run_folder


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have.

    Where no language can be learned for want of labels, all texts with a letter stay.
    """
    with_modest_batches(spark)
    trees = language.learn(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = language.identified(F.col("text"), trees)
    return docs.where(predicted["lang_pred"] != language.UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Four-word shingles; fingerprints within four bits are near copies."""
    with_modest_batches(spark)
    return simhash.keep_one_of_each_group(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources weighted 5, 2 and 1 in turn, none taken more than three times over."""
    with_modest_batches(spark)
    return mixing.mixed_documents(docs, weights=(5, 2, 1))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds ``ids`` and the text they ``decoded`` to."""
    with_modest_batches(spark)
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of the folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
