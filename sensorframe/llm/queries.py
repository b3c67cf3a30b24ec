"""The corpus jobs over the tables of a folder, each with the parameters it runs with in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.llm import alignment, decontamination, language, licenses, neighbours, packing, quality, ranked_search, scoring, set_join, simhash, token_files, warc
from sensorframe.llm.common import read_table
from sensorframe.llm.tokens import vocabulary
from sensorframe.session import scratch_path


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), words=3)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary(), capacity=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.predict_languages(read_table(spark, folder, "documents"), folds=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles that they hold."""
    return decontamination.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), threshold=0.3)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents, with the wording they follow and where they depart from it."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files and reports each document as read back from them."""
    files = token_files.write_tokens(read_table(spark, folder, "documents"), vocabulary(), scratch_path(spark, "token-files"))
    return token_files.read_tokens(files)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), every=100, k=10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC files and reports each record as read back from them."""
    files = warc.write_warc(read_table(spark, folder, "pages"), scratch_path(spark, "warc"), date="2024-01-01T00:00:00Z", least_bytes=0)
    return warc.read_warc(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under the attention model and under word frequencies."""
    return scoring.score_documents(read_table(spark, folder, "documents"), vocabulary(), folds=10)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return set_join.similar_documents(read_table(spark, folder, "documents"), words=5, percent=80)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=10)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    return alignment.align_tokens(read_table(spark, folder, "documents"), vocabulary(), vocabulary(name="piece_bpe_32k.model"))
