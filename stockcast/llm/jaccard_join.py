"""Exact Jaccard join of documents on word n-grams, by blocks of a sparse matrix product.

Documents are rows and n-grams columns of an incidence matrix; the product of
the matrix with itself counts how many n-grams two documents share. Only those
entries matter that reach the overlap which the sizes of both sets demand, so
the product is taken in blocks that leave out what cannot get there:

* Equal sets are one row of the matrix, a *class*.
* The first product uses the ``SAMPLE`` n-grams with the smallest hashes of
  each class. Links must share most of them; pairs whose count is below the
  bound are dropped. Columns with ``COMMON`` or more classes stay out: all but
  few classes have enough other columns to be found by.
* Classes made up mainly of common columns get a product of their own over
  whole sets. There, rare n-grams come first, and a class enters only the
  columns that its size leaves open once its unshared n-grams are taken off.

Within a column, classes are compared with the most central one first. Only
pairs that this leaves in different components are then formed, so a group of
thousands of near copies takes thousands of comparisons, not millions. Every
link is confirmed on the whole texts.

The hash sample misses a link with a probability of about 1e-12, below that
of two different n-grams having one 64-bit hash; all else is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.components import connected_components
from stockcast.llm.textscan import chunks, distinct, shingles, words
from stockcast.session import scratch_path

WORDS = 5
SAMPLE = 64
COMMON = 40
# Of a sample of 64, a link at 80 % lacks 13 on average and practically never more than this.
MOST_LACKING = 38
# One megabyte.
BITMAP_BITS = 1 << 23


def _sets(column: pa.Array):
    """The sorted n-gram hashes of every text."""
    for chunk in chunks(column):
        found = words(chunk)
        for first, stop in zip(found.rows[:-1], found.rows[1:]):
            yield distinct(shingles(found.hashes[first:stop], WORDS))


def _sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: size of its set, a hash of the set, and its smallest n-gram hashes."""
    def compute(batches):
        for batch in batches:
            sizes, classes, samples = [], [], []
            for grams in _sets(batch.column(1)):
                sizes.append(len(grams))
                classes.append((grams * (grams ^ (grams >> np.uint64(32)))).sum(dtype=np.uint64))
                samples.append(grams[:SAMPLE].view(np.int64))
            low = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, samples)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *samples])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(classes, np.uint64).view(np.int64)), low], [key, "n", "class", "low"])

    return docs.select(F.col(key), F.col(text)).mapInArrow(compute, f"`{key}` {docs.schema[key].dataType.simpleString()}, n long, class long, low array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts share at least ``percent`` of their n-grams."""
    def compare(batches):
        for batch in batches:
            keep = []
            for one, other in zip(_sets(batch.column(2)), _sets(batch.column(3))):
                both = np.sort(np.concatenate([one, other]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first, second = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _open_columns(texts: DataFrame, percent: int) -> DataFrame:
    """Rare-first columns that each class must enter so that no link is missed, by whole sets.

    ``n_shared`` is the number of a class's n-grams that any other class has,
    ``at`` the place of a column among them, in an order that all classes keep.
    """
    def whole(batches):
        for batch in batches:
            sets = list(_sets(batch.column(1)))
            grams = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), grams], ["class", "n", "grams"])

    cells = texts.mapInArrow(whole, "class long, n long, grams array<long>").select("class", "n", F.explode("grams").alias("gram"))
    held = cells.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    rows = cells.join(held, "gram").groupBy("class", "n").agg(F.sort_array(F.collect_list(F.struct("held", "gram"))).alias("grams")).withColumn("n_shared", F.size("grams").cast("long"))
    opened = (F.col("n_shared") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    return rows.where(opened > 0).select("class", "n", "n_shared", F.posexplode(F.slice("grams", F.lit(1), opened)).alias("at", "g")).select("class", "n", "n_shared", "at", F.col("g.gram").alias("gram"))


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key is in ``wanted``, and few others.

    Keys are marked in a bitmap of fixed size, so that most other rows need not
    be shuffled to be told apart.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    marks = wanted.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("_bits"))
    place = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = rows.withColumn("_bucket", F.bitmap_bucket_number(spot)).join(F.broadcast(marks), "_bucket")
    return held.where(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1).select(*rows.columns)


def _sizes_fit(percent: int) -> Column:
    return (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Link documents whose sets of five-word n-grams have a Jaccard similarity of ``percent`` or more.

    Words are parted by ASCII white space, with A-Z lower-cased; a shorter text
    is one n-gram. Returns the key, ``n_shingles`` and ``component_id``, the
    smallest key that links lead to. NULL, empty and blank texts have no n-gram
    and no link, so each is its own component. Rows with equal keys are kept and
    link by their own texts; a text that only rows without a key have links to
    equal texts alone. ``percent`` must be at least 80.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    spark = docs.sparkSession

    def stage(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    sketches = stage(_sketch(docs, key, text), "sketches")
    classes = sketches.where("n > 0").dropDuplicates(["class"])
    set_sizes = sketches.where("n > 0").select("class", "n", F.size("low").alias("sampled")).distinct()
    lacking = F.when(100 * F.col("n") <= percent * SAMPLE, F.floor(F.col("n") * (100 - percent) / 100)).otherwise(F.least("sampled", F.lit(MOST_LACKING)))
    cells = classes.select("class", F.explode("low").alias("gram"))
    columns = cells.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    shared = stage(cells.join(columns, "gram"), "shared")
    # Classes that share enough of their sample with any others to have a link.
    figures = (shared.groupBy("class").agg(F.count("*").alias("n_shared"), F.sum((F.col("held") >= COMMON).cast("int")).alias("n_common"))
               .join(set_sizes, "class").withColumn("lacking", lacking).where("n_shared >= sampled - lacking")
               .select("class", "n", (F.col("sampled") - F.col("n_common") - F.col("lacking")).alias("least")))
    figures = stage(figures, "figures")

    # Product over columns that are not common: count shared n-grams, drop pairs below their bound.
    rare = stage(shared.where(F.col("held") < COMMON).select("gram", "class").join(figures, "class"), "rare")
    one = rare.select("gram", F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("least").alias("least_a"))
    other = rare.select("gram", F.col("class").alias("b"), F.col("n").alias("n_b"), F.col("least").alias("least_b"))
    counted = (one.join(other, "gram").where((F.col("a") < F.col("b")) & _sizes_fit(percent) & (F.greatest("least_a", "least_b") > 0))
               .groupBy("a", "b").agg(F.count("*").alias("overlap"), F.max(F.greatest("least_a", "least_b")).alias("least"))
               .where("overlap >= least"))
    counted = stage(counted.select("a", "b", "overlap"), "pairs")

    # Texts of all classes that may have a link: one document each.
    heads = sketches.join(figures.select("class"), "class", "left_semi").groupBy("class").agg(F.min(key).alias("_head"))
    heads = stage(heads.where("_head IS NOT NULL"), "heads")
    found = _likely(docs.select(F.col(key).alias("_head"), F.col(text).alias("_text")), "_head", heads.select("_head"))
    # The sets are hashed between bitmap and join: a semi join right behind the bitmap would be moved in front of it and shuffle all texts.
    found = _sketch(found.select(F.struct("_head", "_text").alias("doc"), "_text"), "doc", "_text").select("class", "doc.*")
    texts = stage(found.join(heads, ["class", "_head"], "left_semi").dropDuplicates(["class", "_head"]).select("class", "_text"), "texts")

    # Product over whole sets, for classes that consist mainly of common columns.
    dense = _open_columns(texts.join(figures.where("least <= 0").select("class"), "class", "left_semi"), percent)
    dense = stage(dense, "dense")
    centre = dense.groupBy("gram").agg(F.max(F.struct("n_shared", F.col("class").alias("b"), F.col("n").alias("n_b"))).alias("c")).select("gram", "c.*")
    stars = (dense.select("gram", F.col("class").alias("a"), F.col("n").alias("n_a")).join(centre, "gram").where((F.col("a") != F.col("b")) & _sizes_fit(percent))
             .groupBy("a").agg(F.max(F.struct("n_shared", "b")).alias("best")).select("a", "best.b"))
    nearest = counted.unionByName(counted.select(F.col("b").alias("a"), F.col("a").alias("b"), "overlap")).groupBy("a").agg(F.max(F.struct("overlap", "b")).alias("best")).select("a", "best.b")
    links = stage(_confirmed(stars.unionByName(nearest).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), texts, percent), "first-links")
    parts = connected_components(links)

    # Pairs that could still join two components.
    part_a, part_b = parts.toDF("a", "part_a"), parts.toDF("b", "part_b")
    apart = F.coalesce("part_a", "a") != F.coalesce("part_b", "b")
    left = counted.select("a", "b").join(part_a, "a", "left").join(part_b, "b", "left").where(apart).select("a", "b")
    placed = dense.join(parts.toDF("class", "part"), "class", "left").withColumn("part", F.coalesce("part", "class"))
    mixed = placed.groupBy("gram").agg(F.min("part").alias("least_part"), F.max("part").alias("most_part")).where("least_part <> most_part").select("gram")
    placed = stage(placed.join(mixed, "gram", "left_semi"), "placed")
    one, other = (placed.select("gram", F.col("class").alias(x), F.col("n").alias(f"n_{x}"), (F.col("n_shared") - F.col("at") - 1).alias(f"after_{x}"), F.col("part").alias(f"part_{x}")) for x in "ab")
    # Columns stand in one order, so behind the first one that two classes share come all others that they share.
    sizes, after = F.col("n_a") + F.col("n_b"), F.least("after_a", "after_b")
    reach = (100 + percent) * (1 + after) >= percent * sizes
    crossing = (one.join(other, "gram").where((F.col("a") < F.col("b")) & (F.col("part_a") != F.col("part_b")) & _sizes_fit(percent) & reach)
                .groupBy("a", "b").agg(F.count("*").alias("overlap"), F.min(after).alias("after"), F.max(sizes).alias("sizes"))
                .where((100 + percent) * (F.col("overlap") + F.col("after")) >= percent * F.col("sizes")).select("a", "b"))
    rest = _confirmed(left.unionByName(crossing).distinct(), texts, percent)
    parts = connected_components(links.unionByName(rest)).toDF("class", "part")

    placed = sketches.select(key, "n", "class").join(parts, "class", "left").withColumn("part", F.when(F.col("n") > 0, F.coalesce("part", "class")))
    smallest = placed.where("n > 0").groupBy("part").agg(F.min(key).alias("component_id"))
    return placed.join(smallest, "part", "left").select(key, F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"))
