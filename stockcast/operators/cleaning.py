"""Cleaning rules for the marketplace tables.

Every rule is a ``DataFrame -> DataFrame`` function and is idempotent:
applying it to its own output changes nothing. Rules that remove rows also
return what they removed, so deletes can be cascaded with anti joins instead
of collecting id lists on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast.functions.text import blank_to_null, clean_code, pad_zip, strip_ws, title_case
from stockcast.sources.schemas import PRODUCT_COUNTS, PRODUCT_MEASURES

DEFAULT_CATEGORY = "outros"
DEFAULT_CATEGORY_ENGLISH = "others"
CATEGORY = "product_category_name"


# --- categories --------------------------------------------------------------

def ensure_default_category(translation: DataFrame, name: str = DEFAULT_CATEGORY,
                            english: str = DEFAULT_CATEGORY_ENGLISH) -> DataFrame:
    """All rows of the category table, plus ``(name, english)`` when no row
    has exactly that category name."""
    spark = translation.sparkSession
    default = spark.createDataFrame([(name, english)], translation.schema)
    missing = default.join(translation.select(CATEGORY), on=CATEGORY, how="left_anti")
    return translation.unionByName(missing)


def known_categories(translation: DataFrame, name: str = DEFAULT_CATEGORY) -> DataFrame:
    """Distinct category names of the table plus the default, flagged known.

    The planner broadcasts this small dimension where its measured size allows.
    """
    names = ensure_default_category(translation, name).select(CATEGORY).distinct()
    return names.withColumn("_known", F.lit(True))


def repair_category_column(df: DataFrame, translation: DataFrame, col: str = CATEGORY,
                           default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Replace a NULL or unknown category in ``col`` by ``default``.

    Names compare exactly: case, accents and white space matter.
    """
    known = known_categories(translation, default).withColumnRenamed(CATEGORY, "_cat")
    joined = df.join(known, df[col] == known["_cat"], "left")
    fixed = F.when(F.col("_known"), F.col(col)).otherwise(F.lit(default))
    return joined.select(*[fixed.alias(c) if c == col else F.col(c) for c in df.columns])


def repair_product_category(products: DataFrame, translation: DataFrame,
                            default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Every product gets a known category; NULL or unknown become ``default``."""
    return repair_category_column(products, translation, CATEGORY, default)


# --- product measures ---------------------------------------------------------

def _nan_to_null(c: str) -> Column:
    x = F.col(c)
    return F.when(~F.isnan(x), x)


def impute_product_measures(products: DataFrame, measures: list[str] | None = None,
                            counts: list[str] | None = None) -> DataFrame:
    """Fill missing measures with the category median, then the overall
    median, then 0.

    Runs after :func:`repair_product_category`. The median of an even number of
    values is the mean of the two middle ones. Count columns become whole
    numbers (medians rounded half-to-even); size columns keep the median as it
    is. Exact medians buffer a category's values; see
    :func:`stockcast.operators.profile.approx_category_medians` for the
    bounded-memory variant.
    """
    measures = measures or PRODUCT_MEASURES
    counts = set(PRODUCT_COUNTS if counts is None else counts)
    clean = products.select(*[_nan_to_null(c).alias(c) if c in measures else F.col(c)
                              for c in products.columns])
    # One aggregation gives both levels: the rollup's grand-total row holds the
    # overall medians, which a window over the small result (one row per
    # category) attaches to every category row before the single join back.
    meds = (clean.rollup(CATEGORY)
            .agg(F.grouping(CATEGORY).alias("_total"), *[F.median(c).alias(f"_med_{c}") for c in measures]))
    everything = Window.partitionBy()
    levels = meds.select(
        CATEGORY, "_total",
        *[F.col(f"_med_{c}") for c in measures],
        *[F.max(F.when(F.col("_total") == 1, F.col(f"_med_{c}"))).over(everything).alias(f"_all_{c}")
          for c in measures])
    per_cat = levels.where(F.col("_total") == 0).drop("_total")
    joined = clean.join(per_cat, on=CATEGORY, how="left")
    out = []
    for c in products.columns:
        if c not in measures:
            out.append(F.col(c))
            continue
        cat_med, all_med = F.col(f"_med_{c}"), F.col(f"_all_{c}")
        if c in counts:
            cat_med, all_med = F.bround(cat_med, 0), F.bround(all_med, 0)
        fallback = F.when(all_med.isNull() | (all_med == 0), F.lit(0.0)).otherwise(all_med)
        filled = F.coalesce(F.col(c), cat_med, fallback)
        out.append((filled.cast("bigint") if c in counts else filled.cast("double")).alias(c))
    return joined.select(*out)


def conform_product_types(products: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Cast product counts and sizes to integers, truncating toward zero.

    NULL, NaN and values outside the integer range become NULL; no row is
    dropped or added.
    """
    measures = measures or PRODUCT_MEASURES
    lo, hi = -(2 ** 31), 2 ** 31 - 1

    def conform(c: str) -> Column:
        x = F.col(c).cast("double")
        ok = ~F.isnan(x) & (x > F.lit(lo - 1.0)) & (x < F.lit(hi + 1.0))
        return F.when(ok, x.try_cast(T.IntegerType())).alias(c)

    return products.select(*[conform(c) if c in measures else F.col(c) for c in products.columns])


# --- places and addresses -----------------------------------------------------

def dedupe_geolocation(geolocation: DataFrame) -> DataFrame:
    """Distinct rows of the place table (NULL equals NULL, text exact)."""
    return geolocation.dropDuplicates()


def standardize_address(df: DataFrame, prefix: str) -> DataFrame:
    """City stripped and title-cased, state stripped and upper-cased, zip
    stripped and padded to five digits when shorter. NULL stays NULL."""
    zip_c, city, state = f"{prefix}_zip_code_prefix", f"{prefix}_city", f"{prefix}_state"
    fixed = {
        zip_c: pad_zip(zip_c),
        city: title_case(strip_ws(city)),
        state: F.upper(strip_ws(state)),
    }
    return df.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in df.columns])


# --- orders and payments ------------------------------------------------------

def normalize_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Strip and lower-case the code columns (order status, payment type)."""
    return df.select(*[clean_code(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def _invalid_order(status: Column, delivered: Column) -> Column:
    return F.coalesce((clean_code(status) == "delivered") & delivered.isNull(), F.lit(False))


def drop_invalid_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into (kept, removed ids).

    Removed: status 'delivered' (after stripping and lower-casing) with no
    delivery date. Orders with a NULL status are kept.
    """
    bad = _invalid_order(F.col("order_status"), F.col("order_delivered_customer_date"))
    kept = orders.where(~bad)
    removed = orders.where(bad).select("order_id").distinct()
    return kept, removed


def backfill_approval(orders: DataFrame) -> DataFrame:
    """A missing approval time takes the purchase time, unless the order is
    canceled or has no status. The status is normalised on the way."""
    status = clean_code("order_status")
    approved = F.coalesce(
        F.col("order_approved_at"),
        F.when(status.isNotNull() & (status != "canceled"), F.col("order_purchase_timestamp")),
    )
    fixed = {"order_status": status, "order_approved_at": approved}
    return orders.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in orders.columns])


def cascade_delete(child: DataFrame, removed: DataFrame, key: str = "order_id") -> DataFrame:
    """Drop child rows whose order was removed; other orphans stay."""
    return child.join(removed.select(key), on=key, how="left_anti")


# --- reviews ------------------------------------------------------------------

def keep_latest(df: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per ``key``: the row with the latest ``ts``, NULL times last.

    Written as a ``max_by`` aggregate rather than a window, so a key repeated
    many times is pre-aggregated map-side instead of sorted in one task.
    """
    rest = [c for c in df.columns if c != key]
    order_key = F.struct(F.col(ts).isNotNull().alias("has"), F.col(ts).alias("ts"), *rest)  # equal times: greatest row
    picked = df.groupBy(key).agg(F.max_by(F.struct(*rest), order_key).alias("_r"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_r.{c}").alias(c) for c in df.columns])


def latest_review_per_id(reviews: DataFrame) -> DataFrame:
    """One row per review id: the one answered last."""
    return keep_latest(reviews, "review_id", "review_answer_timestamp")


def normalize_review_text(reviews: DataFrame) -> DataFrame:
    """Strip review title and message; empty or placeholder text becomes NULL."""
    cols = {"review_comment_title", "review_comment_message"}
    return reviews.select(*[blank_to_null(c).alias(c) if c in cols else F.col(c)
                            for c in reviews.columns])


def normalize_text(df: DataFrame) -> DataFrame:
    """Strip every text column; empty and placeholder values become NULL."""
    return df.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def coerce_types(df: DataFrame, timestamps: list[str] = (), numbers: list[str] = ()) -> DataFrame:
    """Parse timestamp and number columns; unparsable values become NULL and
    absent columns are skipped."""
    ts, num = set(timestamps) & set(df.columns), set(numbers) & set(df.columns)

    def coerce(c: str) -> Column:
        if c in ts:
            return F.col(c).try_cast(T.TimestampNTZType()).alias(c)
        if c in num:
            return F.col(c).try_cast(T.DoubleType()).alias(c)
        return F.col(c)

    return df.select(*[coerce(c) for c in df.columns])
