"""Cleaning and loading runs: the full load and the monthly increment.

A run is a composition of lazy operators; the only materialisation points are
the writes of the warehouse tables and of the panel, which also cut lineage
for whatever reads them next.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import cleaning, quality
from stockcast.operators.panel import monthly_base
from stockcast.sources import schemas, warehouse
from stockcast.sources.tables import empty_table

# Tables listed by the row-count reports, in reporting order.
REPORT_ORDER = ["customers", "sellers", "category_translation", "products", "orders",
                "order_items", "order_payments", "order_reviews", "geolocation"]


@dataclass
class CleanResult:
    tables: dict[str, DataFrame]
    audit: DataFrame
    removed_orders: DataFrame
    observed: list | None = None

    def observed_audit(self, spark: SparkSession) -> DataFrame:
        """The audit from row counts observed while the cleaned tables were
        written (no extra pass over the data). Call after the writes."""
        rows = []
        for table, step, before, after in self.observed:
            b, a = before.get["n"], after.get["n"]
            pct = 0.0 if b == 0 else round_half_even(100.0 * (b - a) / b, 3)
            rows.append((table, step, b, a, b - a, pct))
        return spark.createDataFrame(
            rows, "table_name string, step string, rows_before bigint, rows_after bigint, delta bigint, pct double")


def round_half_even(x: float, digits: int) -> float:
    from decimal import ROUND_HALF_EVEN, Decimal
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


def _count(df: DataFrame, table: str, step: str, kind: str) -> DataFrame:
    return df.agg(F.count("*").alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(step).alias("step"), F.lit(kind).alias("kind"), "n")


def clean_dataset(raw: dict[str, DataFrame], observe: bool = False) -> CleanResult:
    """Apply the ten cleaning rules in order and audit each step.

    The audit counts rows entering and leaving each step, from the raw input,
    so rows removed by a cascade show up in the step that removed them. As a
    lazy table it recounts every step; with ``observe`` each step's input and
    output also carry a row-count observation that is filled while the
    cleaned tables are written, so :meth:`CleanResult.observed_audit` needs
    no pass of its own.
    """
    observed: list = []
    seen: dict[int, tuple] = {}

    def watch(df: DataFrame) -> tuple[DataFrame, object]:
        if not observe:
            return df, None
        key = id(df)
        if key not in seen:
            obs = Observation()
            seen[key] = (df.observe(obs, F.count(F.lit(1)).alias("n")), obs)
        return seen[key]

    t = {}
    r = {n: watch(df) for n, df in raw.items()}
    raw_w = {n: pair[0] for n, pair in r.items()}
    steps: list[tuple[str, str, DataFrame, DataFrame]] = []

    def step(table: str, name: str, before: DataFrame, after: DataFrame) -> DataFrame:
        after_w, obs_after = watch(after)
        steps.append((table, name, before, after))
        if observe:
            observed.append((table, name, _obs_of(before), obs_after))
        return after_w

    def _obs_of(df: DataFrame):
        for d, o in seen.values():
            if d is df:
                return o
        return None

    t["category_translation"] = step("category_translation", "ensure_default_category",
                                     raw_w["category_translation"],
                                     cleaning.ensure_default_category(raw_w["category_translation"]))
    repaired = step("products", "repair_product_category", raw_w["products"],
                    cleaning.repair_product_category(raw_w["products"], raw_w["category_translation"]))
    t["products"] = step("products", "impute_product_measures", repaired,
                         cleaning.impute_product_measures(repaired))
    t["geolocation"] = step("geolocation", "dedupe_geolocation", raw_w["geolocation"],
                            cleaning.dedupe_geolocation(raw_w["geolocation"]))
    t["customers"] = step("customers", "standardize_addresses", raw_w["customers"],
                          cleaning.standardize_address(raw_w["customers"], "customer"))
    t["sellers"] = step("sellers", "standardize_addresses", raw_w["sellers"],
                        cleaning.standardize_address(raw_w["sellers"], "seller"))
    orders = step("orders", "normalize_codes", raw_w["orders"],
                  cleaning.normalize_codes(raw_w["orders"], ["order_status"]))
    payments = step("order_payments", "normalize_codes", raw_w["order_payments"],
                    cleaning.normalize_codes(raw_w["order_payments"], ["payment_type"]))
    kept, removed = cleaning.drop_invalid_orders(orders)
    kept = step("orders", "drop_invalid_orders", orders, kept)
    t["orders"] = step("orders", "backfill_approval", kept, cleaning.backfill_approval(kept))
    t["order_items"] = step("order_items", "cascade_delete", raw_w["order_items"],
                            cleaning.cascade_delete(raw_w["order_items"], removed))
    t["order_payments"] = step("order_payments", "cascade_delete", payments,
                               cleaning.cascade_delete(payments, removed))
    reviews = step("order_reviews", "cascade_delete", raw_w["order_reviews"],
                   cleaning.cascade_delete(raw_w["order_reviews"], removed))
    t["order_reviews"] = step("order_reviews", "latest_review_per_id", reviews,
                              cleaning.latest_review_per_id(reviews))
    return CleanResult(t, _audit(steps), removed, observed if observe else None)


def _audit(steps: list[tuple[str, str, DataFrame, DataFrame]]) -> DataFrame:
    parts = []
    for i, (table, name, before, after) in enumerate(steps):
        parts.append(_count(before, table, name, "before").withColumn("pos", F.lit(i)))
        parts.append(_count(after, table, name, "after").withColumn("pos", F.lit(i)))
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    wide = (counts.groupBy("pos", "table_name", "step")
            .agg(F.max(F.when(F.col("kind") == "before", F.col("n"))).alias("rows_before"),
                 F.max(F.when(F.col("kind") == "after", F.col("n"))).alias("rows_after")))
    delta = F.col("rows_before") - F.col("rows_after")
    return (wide.select("pos", "table_name", "step", F.col("rows_before").cast("bigint"),
                        F.col("rows_after").cast("bigint"), delta.cast("bigint").alias("delta"),
                        F.when(F.col("rows_before") == 0, F.lit(0.0))
                        .otherwise(F.bround(100.0 * delta / F.col("rows_before"), 3)).alias("pct"))
            .orderBy("pos").drop("pos"))


def rows_in_out(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Raw and cleaned row counts per table."""
    parts = [raw[n].agg(F.count("*").alias("rows_in")).select(F.lit(n).alias("table_name"), "rows_in")
             .join(cleaned[n].agg(F.count("*").alias("rows_out")).withColumn("table_name", F.lit(n)),
                   "table_name")
             for n in REPORT_ORDER]
    return reduce(lambda a, b: a.unionByName(b), parts).select(
        "table_name", F.col("rows_in").cast("bigint"), F.col("rows_out").cast("bigint"))


def quality_gate(cleaned: dict[str, DataFrame], report: str | None = None) -> DataFrame:
    """The gate's checks, written to ``report`` if given; raises when any fails."""
    return quality.enforce(quality.quality_checks(cleaned), report)


def profile_raw(raw: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write the raw-table profiles (shapes, NULLs, duplicates, orphans) as
    report tables under ``out_dir``; rows per report."""
    reports = {"table_shapes": quality.table_shapes(raw), "null_profile": quality.null_profile(raw),
               "duplicate_profile": quality.duplicate_profile(raw), "orphan_counts": quality.orphan_counts(raw)}
    spark = next(iter(raw.values())).sparkSession
    out = {}
    for name, df in reports.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path).count()
    return out


def initial_load(raw: dict[str, DataFrame], target: str, force: bool = False) -> DataFrame:
    """Full load: check that all nine tables are present, clean them into new
    copies, pass the gate on those, profile the raw tables, and switch the
    warehouse to the new copies. Until then the old tables stay in use, also
    when a load breaks off. Skipped when the warehouse's orders already hold
    rows, unless forced. Returns rows written per table."""
    spark = next(iter(raw.values())).sparkSession
    missing = [n for n in schemas.RAW_SCHEMAS if n not in raw]
    if missing:
        raise ValueError(f"full load needs all nine tables; missing: {', '.join(missing)}")
    if warehouse.is_loaded(spark, target) and not force:
        rows = [(n, 0, True) for n in REPORT_ORDER]
    else:
        folder = warehouse.stage_version(clean_dataset(raw).tables, target)
        cleaned = warehouse.read_warehouse(spark, os.path.join(target, folder))
        quality_gate(cleaned)
        profile_raw(raw, os.path.join(target, "_profile"))
        warehouse.switch_version(spark, target, folder, list(cleaned))
        rows = [(n, cleaned[n].count(), False) for n in REPORT_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, skipped boolean")


# --- monthly increment ----------------------------------------------------------

INCREMENT_KEYS = {"orders": ["order_id"], "order_items": ["order_id", "order_item_id"],
                  "customers": ["customer_id"]}


def clean_batch(batch: dict[str, DataFrame], stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean a monthly batch as stored rows are cleaned, checking its keys
    against stored plus batch rows. Missing batch tables count as empty."""
    spark = next(iter(stored.values())).sparkSession
    b = {n: batch.get(n, empty_table(spark, n)) for n in INCREMENT_KEYS}
    orders = cleaning.normalize_codes(b["orders"], ["order_status"])
    kept, removed = cleaning.drop_invalid_orders(orders)
    out = {
        "orders": cleaning.backfill_approval(kept),
        "order_items": cleaning.cascade_delete(b["order_items"], removed),
        "customers": cleaning.standardize_address(b["customers"], "customer"),
    }
    all_orders = stored["orders"].select("order_id").unionByName(out["orders"].select("order_id"))
    all_customers = stored["customers"].select("customer_id").unionByName(out["customers"].select("customer_id"))
    checks = [
        ("orders.customer_id -> customers",
         quality.orphan_count(out["orders"], "customer_id", all_customers, "customer_id")),
        ("order_items.order_id -> orders",
         quality.orphan_count(out["order_items"], "order_id", all_orders, "order_id")),
        ("order_items.product_id -> products",
         quality.orphan_count(out["order_items"], "product_id", stored["products"], "product_id")),
        *([("order_items.seller_id -> sellers",
            quality.orphan_count(out["order_items"], "seller_id", stored["sellers"], "seller_id"))] if "sellers" in stored else []),
    ]
    gate = reduce(lambda a, b2: a.unionByName(b2),
                  [df.select(F.lit(n).alias("check"), F.col("orphans").alias("value"),
                             (F.col("orphans") == 0).alias("passed")) for n, df in checks])
    quality.enforce(gate)
    return out


def monthly_increment(spark: SparkSession, stored_root: str, batch: dict[str, DataFrame],
                      panel_path: str, as_of: dt.date | None = None) -> DataFrame:
    """Append a batch's unseen keys to the warehouse and rebuild the panel.

    ``stored_root`` holds the warehouse tables. Orders are required in the
    batch. Each table gains only keys it does not hold yet (parents first);
    each batch is staged before it is appended, so a retried run finishes a
    partial batch without duplicates. The panel leaves out months unfinished
    by ``as_of``. Returns rows before, added and after.
    """
    if "orders" not in batch:
        raise ValueError("a monthly batch must contain orders")
    stored = warehouse.read_warehouse(spark, stored_root)
    cleaned = clean_batch(batch, stored)
    report = []
    for name in ["customers", "orders", "order_items"]:
        before = stored[name].count()
        new_rows = warehouse.append_new_rows(stored[name], cleaned[name], INCREMENT_KEYS[name])
        staging = os.path.join(stored_root, "_staging", name)
        added = warehouse.append_to_table(spark, new_rows, stored_root, name, staging)
        report.append((name, before, added, before + added))
    grown = warehouse.read_warehouse(spark, stored_root)
    base = monthly_base(grown["orders"], grown["order_items"], grown["products"],
                        grown["category_translation"], grown["order_payments"], as_of)
    base.write.mode("overwrite").parquet(panel_path)
    order = {"orders": 0, "order_items": 1, "customers": 2}
    report.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def run_load(spark: SparkSession, mode: str, source_dir: str, warehouse_dir: str, panel_path: str,
             force: bool = False, file_format: str = "parquet", as_of: dt.date | None = None) -> DataFrame:
    """Entry point of the loading flow. ``mode`` 'initial' (the default flow)
    fully loads the raw tables of ``source_dir``; 'monthly' appends the batch
    found in ``source_dir``. Both end by writing the monthly panel, up to the
    last month that was over by ``as_of`` if given. ``file_format`` is that of
    the source files: ``parquet``, or ``csv`` with a header line."""
    from stockcast.sources.tables import load_batch, load_tables
    if mode == "initial":
        report = initial_load(load_tables(spark, source_dir, file_format=file_format), warehouse_dir, force)
        grown = warehouse.read_warehouse(spark, warehouse_dir)
        monthly_base(grown["orders"], grown["order_items"], grown["products"], grown["category_translation"],
                     grown["order_payments"], as_of).write.mode("overwrite").parquet(panel_path)
        return report
    if mode == "monthly":
        return monthly_increment(spark, warehouse_dir, load_batch(spark, source_dir, file_format=file_format), panel_path, as_of)
    raise ValueError(f"unknown load mode {mode!r}; use 'initial' or 'monthly'")
