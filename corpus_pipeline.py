"""From raw documents to packed training sequences, in four stages.

Documents that the quality rules reject go first, then all but one of each group of
near-duplicates, then passages that repeat an earlier place of what is left. The
remaining texts are packed into sequences of 2,048 tokens. Each stage's result is
written as Parquet in the shared folder and read again by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.packing import packed_texts
from lendlake.llm.quality import keep_good_documents
from lendlake.llm.sentences import without_repeated_passages
from lendlake.llm.simhash import keep_one_of_each_group
from lendlake.llm.tables import table
from lendlake.session import stored_copy

# Python workers live on from stage to stage, and so does what packing keeps in them.
KEPT_WORDS = 300_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the folder's labels."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are
    linked by at most two differing bits."""
    return keep_one_of_each_group(docs, words_per_shingle=3, max_bits=2)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier place holds."""
    return without_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_texts(docs, tokenizer, capacity=2048, kept_words=KEPT_WORDS)


STAGES = [
    ("quality_rules", keep_good),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir` and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir), name)
    return docs
