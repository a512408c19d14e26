"""Results stay exact when one product holds a third of all items and the
joins run as shuffles with skewed partitions split at runtime."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockcast import jobs
from tests.conftest import RAW_TABLES, compare_with_sql


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_mid):
    out = tempfile.mkdtemp(prefix="stockcast-skew-")
    for t in RAW_TABLES:
        if t != "order_items":
            shutil.copy(os.path.join(sf_mid, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    path = os.path.join(sf_mid, "order_items.parquet")
    table = pq.read_table(path)
    items = table.to_pandas()
    hot = items["product_id"].dropna().iloc[0]
    # Made-up skew for the test: a third of the items move to one product,
    # chosen by key so that copies of a row stay copies.
    pick = (items["order_id"].str[:6].apply(lambda h: int(h, 16)) + items["order_item_id"]) % 3 == 0
    items.loc[pick, "product_id"] = hot
    pq.write_table(pa.Table.from_pandas(items, schema=table.schema, preserve_index=False),
                   os.path.join(out, "order_items.parquet"))
    return out


@pytest.fixture()
def shuffle_joins(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["monthly_base", "top_categories", "orphan_counts", "value_features",
                                  "delivered_order_items"])
def test_skewed_product_keeps_results_exact(spark, skewed_dir, shuffle_joins, name):
    compare_with_sql(getattr(jobs, name)(spark, skewed_dir), skewed_dir, name)
