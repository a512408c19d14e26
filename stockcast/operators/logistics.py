"""Where orders travel from and to, how long they take, and which ones will be late."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.dates import whole_days
from stockcast.functions.text import clean_code, pad_zip
from stockcast.operators.cleaning import standardize_address
from stockcast.operators.panel import first_payments

EARTH_RADIUS_KM = 6371.0


# --- places ---------------------------------------------------------------------

def zip_positions(geolocation: DataFrame) -> DataFrame:
    """One position per cleaned zip: the mean of its rows, each different row counted once."""
    lat, lng = "geolocation_lat", "geolocation_lng"
    return (geolocation.where(F.col(lat).isNotNull() & F.col(lng).isNotNull()).distinct()
            .groupBy(pad_zip("geolocation_zip_code_prefix").alias("zip"))
            .agg(F.avg(F.col(lat).cast("double")).alias("lat"), F.avg(F.col(lng).cast("double")).alias("lng")))


def located(parties: DataFrame, prefix: str, positions: DataFrame) -> DataFrame:
    """Customers or sellers with their cleaned state and the position of their zip (NULL if unknown)."""
    clean = standardize_address(parties, prefix).select(f"{prefix}_id", F.col(f"{prefix}_state"), F.col(f"{prefix}_zip_code_prefix").alias("zip"))
    return clean.join(positions, "zip", "left").select(f"{prefix}_id", f"{prefix}_state", F.col("lat").alias(f"{prefix}_lat"), F.col("lng").alias(f"{prefix}_lng"))


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance of two positions in degrees, by the haversine formula."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))  # rounding can pass 1


def _delivered(orders: DataFrame) -> DataFrame:
    return orders.where((clean_code("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())


def _late() -> Column:
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def delivery_lanes(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Distance, freight, delivery time and lateness of items per seller state and customer state.

    Counts the items of delivered orders whose seller and customer exist.
    Customers are joined to orders first, so items are shuffled by order alone;
    a busy lane is summed up in each task before it is put together.
    """
    positions = zip_positions(geolocation)
    facts = (_delivered(orders).join(located(customers, "customer", positions), "customer_id")
             .select("order_id", "customer_state", "customer_lat", "customer_lng",
                     whole_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"), _late().cast("double").alias("late")))
    sold = (items.select("order_id", "order_item_id", "seller_id", "freight_value").join(facts, "order_id")
            .dropDuplicates(["order_id", "order_item_id"]).join(located(sellers, "seller", positions), "seller_id"))
    km = distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return (sold.withColumn("km", km).groupBy("seller_state", "customer_state")
            .agg(F.count("*").alias("items"), F.count("km").alias("located_items"), F.avg("km").alias("mean_distance_km"),
                 F.avg(F.col("freight_value").cast("double")).alias("mean_freight"), F.avg("days").alias("mean_delivery_days"), F.avg("late").alias("late_share")))


# --- risk of a late delivery --------------------------------------------------------

LEARN_UNTIL = dt.date(2018, 1, 1)
RISK_INPUTS = ["promised_days", "promised_days_squared", "items", "price", "freight", "weight", "installments", "distance", "far", "unplaced", "weekend"]


def known_at_purchase(orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame,
                      geolocation: DataFrame) -> DataFrame:
    """What is known of each order when it is bought, as numbers; what is missing counts as 0.

    Uses the purchase and estimated times, items, products, places and the first
    payment, and nothing that happens to the order later.
    """
    positions = zip_positions(geolocation)
    bought = (orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date")
              .join(located(customers, "customer", positions).dropDuplicates(["customer_id"]), "customer_id", "left"))
    heavy = products.select("product_id", F.col("product_weight_g").cast("double").alias("grams")).dropDuplicates(["product_id"])
    parcel = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
              .join(heavy, "product_id", "left").join(located(sellers, "seller", positions).dropDuplicates(["seller_id"]), "seller_id", "left")
              .join(bought.select("order_id", "customer_state", "customer_lat", "customer_lng"), "order_id").dropDuplicates(["order_id", "order_item_id"])
              .groupBy("order_id")
              .agg(F.count("*").alias("n"), F.sum(F.col("price").cast("double")).alias("worth"), F.sum(F.col("freight_value").cast("double")).alias("fee"),
                   F.sum("grams").alias("grams"), F.max(distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")).alias("km"),
                   F.max(F.col("seller_state") != F.col("customer_state")).cast("double").alias("far")))
    days = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")) / 86_400
    promised = F.least(F.greatest(days, F.lit(0.0)), F.lit(60.0)) / 10

    def size(c: str) -> Column:
        return F.log1p(F.greatest(F.when(~F.isnan(c), F.col(c)), F.lit(0.0)))

    columns = {
        "promised_days": promised, "promised_days_squared": promised * promised, "items": size("n"), "price": size("worth"), "freight": size("fee"), "weight": size("grams"),
        "installments": size("payment_installments"), "distance": size("km"), "far": F.col("far"), "unplaced": F.col("km").isNull().cast("double"),
        "weekend": (F.weekday("order_purchase_timestamp") >= 5).cast("double"),
    }
    joined = bought.join(parcel, "order_id", "left").join(first_payments(payments).select("order_id", "payment_installments"), "order_id", "left")
    return joined.select("order_id", "order_purchase_timestamp", *[F.coalesce(columns[name].cast("double"), F.lit(0.0)).alias(name) for name in RISK_INPUTS])


@dataclass
class LateModel:
    """A fitted model of lateness; ``fitted`` is None when all orders learned from were alike."""

    fitted: PipelineModel | None
    orders: int
    late: int

    def save(self, path: str) -> None:
        if self.fitted:
            self.fitted.write().save(path)

    @property
    def share(self) -> float:
        """The share of late orders, drawn a little towards one half."""
        return (self.late + 1) / (self.orders + 2)

    def score(self, facts: DataFrame) -> DataFrame:
        """``order_id`` and ``risk``; never quite 0 or 1."""
        if not self.fitted:
            return facts.select("order_id", F.lit(self.share).alias("risk"))
        edge = 1 / (self.orders + 2)
        found = vector_to_array("probability")[1]
        return self.fitted.transform(facts).select("order_id", F.least(F.greatest(found, F.lit(edge)), F.lit(1 - edge)).alias("risk"))


def fit_late_model(facts: DataFrame) -> LateModel:
    """Logistic regression of ``late`` on what is known at purchase."""
    counts = facts.agg(F.count("*").alias("n"), F.count_if("late").alias("late")).first()
    if counts.late in (0, counts.n):
        return LateModel(None, counts.n, counts.late)
    steps = [VectorAssembler(inputCols=RISK_INPUTS, outputCol="features"), LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50)]
    return LateModel(Pipeline(stages=steps).fit(facts.withColumn("label", F.col("late").cast("double"))), counts.n, counts.late)


def log_loss(risk: Column, late: Column) -> Column:
    return F.avg(-F.log(F.when(late, risk).otherwise(1 - risk)))


def late_delivery_risk(tables: dict[str, DataFrame], out_dir: str, learn_until: dt.date = LEARN_UNTIL) -> DataFrame:
    """The risk that an order arrives after its promised date, for orders bought from ``learn_until`` on.

    The model learns from the delivered orders bought before that day. Saves the
    inputs, the model, the scored orders and a report under the new folder
    ``out_dir``; the report sets the log loss beside that of giving each order
    the share of late ones. Returns ``order_id``, ``late`` and ``risk``.
    """
    spark = tables["orders"].sparkSession
    orders = _delivered(tables["orders"]).where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    facts = known_at_purchase(orders, *[tables[n] for n in ("order_items", "order_payments", "customers", "sellers", "products", "geolocation")])
    facts.join(orders.select("order_id", _late().alias("late")), "order_id").write.parquet(os.path.join(out_dir, "inputs"))
    facts = spark.read.parquet(os.path.join(out_dir, "inputs"))
    new = F.col("order_purchase_timestamp") >= F.lit(learn_until).cast("timestamp_ntz")
    model = fit_late_model(facts.where(~new))
    model.save(os.path.join(out_dir, "model"))
    scored = facts.where(new)
    model.score(scored).join(scored.select("order_id", "late"), "order_id").select("order_id", "late", "risk").write.parquet(os.path.join(out_dir, "scored"))
    result = spark.read.parquet(os.path.join(out_dir, "scored"))
    result.agg(F.count("*").alias("orders"), F.avg(F.col("late").cast("double")).alias("late_share"), log_loss(F.col("risk"), F.col("late")).alias("log_loss"),
               log_loss(F.lit(model.share), F.col("late")).alias("constant_log_loss")).write.parquet(os.path.join(out_dir, "report"))
    return result
