"""One job per operator: ``job(spark, tables_folder)`` runs it over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.llm import (alignment, filter_audit, near_vectors, neighbours, packing, pieces, quality, repeats, secrets, sharding,
                           simhash, urls)

# One vector in so many is a query of the nearest-neighbour search.
QUERY_EVERY = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_rows(vectors, vectors.where(f"vec_id % {QUERY_EVERY} = 0"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return near_vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces, checked by decoding."""
    return pieces.encoding_report(_table(spark, folder, "documents"))


def page_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url."""
    return urls.judge_pages(_table(spark, folder, "pages"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of fixed length."""
    return packing.packing_report(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat anywhere."""
    return repeats.passage_report(_table(spark, folder, "documents"))


def stable_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document."""
    return sharding.shard_report(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_report(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each document filter removes in every order of the filters."""
    return filter_audit.filter_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under two tokenizers, linked where they overlap."""
    return alignment.alignment_report(_table(spark, folder, "documents"))
