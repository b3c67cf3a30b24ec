"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all rows that the one before it kept and is written as Parquet, so a lost run resumes from the last
table. The first four return the columns of ``documents``; the last returns the place of every piece of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.llm import decontamination, language, packing, quality, simhash
from sensorframe.llm.common import read_table
from sensorframe.llm.tokens import vocabulary
from sensorframe.session import scratch_path


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"), threshold=0.3)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language isn't recognised with confidence."""
    return language.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, words=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of at most 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary(), capacity=2048)


STAGES = [
    ("quality classifier", good_text),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; the tables between them go to the shared folder of the session."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
