"""Corpus pipeline: from raw documents to shards of a training mix.

``STAGES`` lists the stages in order.  Each takes the documents that its
predecessor kept and the folder of the tables; all but the last return the
columns of ``documents``.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import word_count
from tidemark.llm.decontamination import find_leaks
from tidemark.llm.language import UNKNOWN, identify_languages, learn_profiles
from tidemark.llm.mixing import mix_documents
from tidemark.llm.sharding import shard_documents
from tidemark.llm.similarity_join import keep_one_of_each_group
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language; ``lang`` becomes the one identified.

    Languages are learned from the documents' own ``lang``; where none has any, all pass unchanged.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    found = identify_languages(docs, profiles).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (similarity 0.8 over five words)."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    # By text, as ids may be NULL or repeat.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_leaks(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64("text") == F.col("leak"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source's words meet its target."""
    mixed = mix_documents(docs.withColumn("__words", word_count(F.col("text"))), size="__words")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix into 40 shards of nearly equal bytes."""
    return shard_documents(docs)


STAGES = [("identify languages", identify), ("join near copies", deduplicate), ("remove benchmark items", decontaminate),
          ("mix sources", mix), ("shard", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the sharded mix."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
