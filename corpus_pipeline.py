"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables; its result is stored before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.llm import bpe, mixing, neardup, quality, toxicity
from starflow.llm.storage import packed, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def toxicity_filter(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.keep_civil(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return neardup.keep_one_per_class(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares, in random order."""
    return mixing.mix(packed(docs, "doc_id", "text", "source")).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives back its text."""
    coded = bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return coded.select("doc_id", "lang", "source", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("lossless"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity_filter),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
