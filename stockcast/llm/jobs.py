"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads whole tables and returns the full
result. Models learn from three quarters of the documents, chosen by a
checksum of their id; the other quarter is marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import (centroid_clustering, decontamination, hard_negatives, html_extraction, jaccard_join, language_id, license_scan, line_dedup,
                           nearest_neighbours, packing, quality_classifier, repetition, sharding, vectors)
from stockcast.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from models of the documents that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_models(language_id.count_trigrams(docs.where(~_held_out())))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and license texts in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def cut_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as checksums.

    The table's files are taken in as up to eight batches.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    files = sorted(docs.inputFiles())
    runs = line_dedup.LineRuns(spark, scratch_path(spark, "line-runs"))
    for first in range(min(8, len(files))):
        runs.add(spark.read.schema(docs.schema).parquet(*files[first::8]))
    kept = line_dedup.cut_common_lines(docs, runs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def score_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document, and whether it passes the quality rules."""
    return repetition.score_repetition(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of equal row counts."""
    placed = sharding.shard_rows(_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return decontamination.match_items(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), packing.default_ranks())


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extraction.extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents that are not held out."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    model = quality_classifier.fit_quality(docs.where(~_held_out()), labels)
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word sequences."""
    return jaccard_join.link_documents(_table(spark, data_dir, "documents").select("doc_id", "text"))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one among all vectors."""
    table = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = nearest_neighbours.build_index(table)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = index.rows.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    return nearest_neighbours.nearest(index, queries, 20)


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after some labels are shifted.

    Components count in steps of 1/256. Every seventh label is moved on by one,
    so that the search also meets rows whose label does not fit their place.
    """
    table = _table(spark, data_dir, "embeddings").where(vectors.whole("embedding", 64))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.select("vec_id", label.alias("label"), vectors.integers("embedding", 256).alias("vector"))
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors in 40 clusters, their components in steps of 1/256."""
    table = _table(spark, data_dir, "embeddings").where(vectors.whole("embedding", 64))
    return centroid_clustering.cluster(table.select("vec_id", vectors.integers("embedding", 256).alias("vector")))
