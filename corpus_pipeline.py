"""From raw documents to packed training sequences, one operator per stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. Its
result is written to the shared work folder and read again as the next stage's
documents, so that a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import decontamination, jaccard_join, language_id, line_dedup, packing
from stockcast.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents are in."""
    return language_id.keep_identified(docs, language_id.fit_models(language_id.count_trigrams(docs)))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    runs = line_dedup.LineRuns(spark, scratch_path(spark, "line-runs"))
    runs.add(docs)
    kept = line_dedup.cut_common_lines(docs, runs, counts=False)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near duplicates, the document with the smallest id; repeated rows count once."""
    groups = jaccard_join.link_documents(docs.select("doc_id", "text"))
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    return decontamination.drop_contaminated(docs, items)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2048 tokens."""
    return packing.pack(docs, packing.default_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
