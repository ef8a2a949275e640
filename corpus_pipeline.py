"""A training corpus from raw documents: five steps, each stored before the next reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import bpe, decontamination, near_duplicates, quality_classifier, toxicity
from cinelake.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labelled ones among them."""
    labels = spark.read.parquet(f"{raw_dir}/labels.parquet")
    return toxicity.remove_toxic(docs, toxicity.learn(docs, labels))


def drop_poor(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    labels = spark.read.parquet(f"{raw_dir}/labels.parquet")
    labels = labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality_classifier.keep_good(docs, quality_classifier.fit(quality_classifier.describe(docs), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaked(docs, spark.read.parquet(f"{raw_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, raw_dir: str) -> DataFrame:
    """Token ids of each remaining document, in place of its text."""
    coded = bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint")).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("encoding", encode),
]


def run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the stored result of the last."""
    docs = spark.read.parquet(f"{raw_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, raw_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
