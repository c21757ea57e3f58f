"""From raw documents to sharded training data, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and the folder of the other tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.decontaminate import find_benchmark_text
from gridcast.llm.mixing import mixed_documents
from gridcast.llm.quality import learned_model, score_quality
from gridcast.llm.sharding import balanced_shards
from gridcast.llm.similarity_join import similar_documents
from gridcast.sources.store import store_root
from gridcast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text scores at least 0.3 for quality."""
    return score_quality(docs, learned_model(spark, docs, data_dir), score_col="_score").where("_score >= 0.3").drop("_score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without an id are kept.

    Near copies share four fifths of their five-word shingles.  Repeated rows of the kept id stay as they are.
    """
    groups = similar_documents(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(groups, docs["doc_id"] == groups["_copy"], "left_anti")


def keep_clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of ten words from a benchmark item."""
    found = find_benchmark_text(docs.withColumn("_doc", F.struct(*docs.columns)).select("_doc", "text"), read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select("_doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One and a half times as many words, with sources at their target weights; a document may come twice."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with one of eight shards of near-equal bytes."""
    return balanced_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", keep_clean),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared store and read back."""
    docs = read_table(spark, data_dir, "documents")
    folder = os.path.join(store_root(spark), f"corpus-{uuid.uuid4().hex[:12]}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
