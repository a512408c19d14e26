"""Removal of lines that recur across a corpus, with levelled sorted runs.

The corpus arrives in batches. Each batch adds one run: its distinct line
hashes with the number of documents that hold them, sorted by hash. When a
level has ``fanout`` runs they are merged into one of the next level, so a
line hash is rewritten only logarithmically often and few runs stay to be read.
A batch's lines are joined with the merged runs by sort-merge; what does not
stay after that anti-join is cut from the texts.

Lines are compared by a 64-bit hash of their key: white space stripped at both
ends and A-Z lower-cased. All work is done by DataFrame functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def line_key(text: Column) -> Column:
    """The form in which lines (or whole texts) are compared; line breaks inside stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _hash(line: Column) -> Column:
    key = F.btrim(line, F.lit(BLANKS))
    return F.when(key != "", F.xxhash64(key))


def line_hashes(text: Column) -> Column:
    """One hash per line of ``text``, and NULL for lines with an empty key."""
    return F.transform(F.split(line_key(F.coalesce(text, F.lit(""))), "\n"), _hash)


class LineRuns:
    """Runs of (``line``, ``n_docs``) under a shared folder, by level."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder.rstrip("/"), fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.folder}/level{level}-{self._written:06d}"
        rows.repartitionByRange("line").sortWithinPartitions("line").write.parquet(path)
        self._written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.schema("line long, n_docs long").parquet(path) for path in paths]
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, batch: DataFrame, text: str = "text") -> None:
        """Record a batch's lines, then merge every level that has become full."""
        lines = batch.select(F.explode(F.array_distinct(line_hashes(F.col(text)))).alias("line")).where("line IS NOT NULL")
        self._write(lines.groupBy("line").agg(F.count("*").alias("n_docs")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def common(self, min_docs: int) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents of all batches."""
        return self._merged([path for level in self.levels for path in level]).where(F.col("n_docs") >= min_docs).select("line")


def cut_common_lines(docs: DataFrame, runs: LineRuns, min_docs: int = 10, key: str = "doc_id", text: str = "text", counts: bool = True) -> DataFrame:
    """Cut every line found in at least ``min_docs`` documents from all texts.

    Returns the rows of ``docs`` with ``text`` replaced by the lines that stay,
    joined by line breaks; with ``counts``, ``n_lines`` (before) and
    ``n_dropped`` are added or replaced. NULL and empty texts count as one empty line, and empty lines
    always stay. Rows with equal or NULL keys are treated alike.
    """
    if counts:
        docs = docs.drop(*{"n_lines", "n_dropped"} - {text, key})
    lines = docs.select(F.col(key).alias("_key"), F.explode(F.array_distinct(line_hashes(F.col(text)))).alias("line")).where("line IS NOT NULL")
    cut = lines.join(runs.common(min_docs), "line", "left_semi").groupBy("_key").agg(F.collect_set("line").alias("_cut"))
    found = docs.join(cut, docs[key].eqNullSafe(cut["_key"]), "left").drop("_key")
    body = F.coalesce(F.col(text), F.lit(""))
    stays = lambda line: ~F.coalesce(F.array_contains("_cut", _hash(line_key(line))), F.lit(False))
    found = found.withColumn("_kept", F.when(F.col("_cut").isNotNull(), F.filter(F.split(body, "\n"), stays)))
    n_lines = F.size(F.split(body, "\n")).cast("long")
    figures = [n_lines.alias("n_lines"), F.when(F.col("_cut").isNull(), F.lit(0)).otherwise(n_lines - F.size("_kept")).cast("long").alias("n_dropped")]
    rest = F.when(F.col("_cut").isNull(), body).otherwise(F.array_join("_kept", "\n"))
    return found.select(*[rest.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns], *figures[:2 * counts])
