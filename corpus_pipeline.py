"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before kept, and the
folder with the other tables. All but the last return rows like those of the
table `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from billforge.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_passages
from billforge.llm.storage import stored


def keep_graded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a model of the reviewers' labels finds toxic or of low quality."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = quality_classifier.train(docs, quality_classifier.suitability_grades(labels), levels=3)
    return quality_classifier.select_documents(docs, model)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look like junk by their statistics."""
    return quality_rules.select_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def strip_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take passages out of texts that an earlier text has."""
    return repeated_passages.strip_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every piece of every document its place in a token sequence."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_graded),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", strip_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table `documents`; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
