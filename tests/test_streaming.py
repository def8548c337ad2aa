"""Streaming output matches the equivalent batch query despite out-of-order input, restarts and a crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from storetally import chat, orders, products, sales, streaming
from storetally.daily import totals_per_day
from storetally.inputs import stream_files, table_schema
from storetally.storage import VersionLog
from tests.records import make_order
from tests.shop import ShopDataset
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_tuples


@pytest.fixture
def shop(spark, sample_dir):
    return ShopDataset(spark, sample_dir)


@pytest.fixture
def deliver(spark, sample_dir, tmp_path, monkeypatch, configure):
    """Return a function that streams a shuffled table in three batches, restarting the query for each.

    The second run fails after writing its batch but before committing the checkpoint, so the third replays it.
    """
    configure("spark.sql.shuffle.partitions", "2")
    original_publish = VersionLog.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise InterruptedError

    def run_stream(table_name, start_query, copies=1):
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        row_indices = list(range(table.num_rows)) * copies
        random.Random(5).shuffle(row_indices)
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def run_batch(batch_index):
            pq.write_table(
                table.take(row_indices[batch_index::3]),
                landing_dir / f"{batch_index}.parquet",
            )
            start_query(
                stream_files(spark, str(landing_dir), table_schema(table_name))
            ).awaitTermination()

        run_batch(0)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionLog, "publish", publish_then_fail)
            run_batch(1)
        run_batch(2)

    return run_stream


def test_daily_shop_stats_stream_matches_batch(deliver, shop, warehouse):
    deliver(
        "shop_orders", lambda df: streaming.start_daily_shop_stats_stream(df, warehouse)
    )
    assert_same_rows(
        warehouse["daily_shop_stats"].read(), totals_per_day(shop.day_orders)
    )


def test_customers_stream_matches_batch(deliver, shop, warehouse):
    deliver("shop_orders", lambda df: streaming.start_customers_stream(df, warehouse))
    assert_same_rows(warehouse["customer_summary"].read(), shop.customers)
    assert any(
        Path(warehouse.path).rglob("*.changelog")
    ), "the state should be in RocksDB"


def test_product_totals_stream_matches_batch(deliver, shop, warehouse):
    deliver(
        "stored_sales", lambda df: streaming.start_product_totals_stream(df, warehouse)
    )
    totals_df = warehouse["product_totals"].read()
    sales_df = shop.table("stored_sales")
    assert_same_rows(
        totals_df.drop("order_estimate"),
        products.running_product_totals(sales_df).drop("order_estimate"),
    )
    exact_counts = sales_df.toPandas().groupby("product").order_no.nunique().to_dict()
    assert dict(
        collect_sorted_tuples(totals_df, "product", "order_estimate")
    ) == pytest.approx(exact_counts, rel=0.06, abs=1)


def test_shipping_backlog_stream_matches_batch(deliver, shop, warehouse):
    deliver(
        "oms_orders", lambda df: streaming.start_shipping_backlog_stream(df, warehouse)
    )
    assert_same_rows(
        warehouse["shipping_backlog"].read().drop("waiting"),
        orders.orders_to_ship(shop.table("oms_orders")),
    )


def test_sales_stream_matches_batch(deliver, shop, warehouse):
    existing_df = sales.to_product_sales(shop.table("stored_sales"))
    warehouse["product_sales"].replace(existing_df)
    deliver("oms_orders", lambda df: streaming.start_sales_stream(df, warehouse))
    expected_df = sales.merge_extracts(
        existing_df, sales.oms_lines_to_sales(shop.table("oms_orders"))
    )
    assert_same_rows(warehouse["product_sales"].read(), expected_df)


def test_chat_intents_stream_deduplicates_messages(
    deliver, shop, warehouse, as_if_large
):
    allowed_users_df = shop.table("allowed_users")
    deliver(
        "chat_messages",
        lambda df: streaming.start_chat_intents_stream(df, allowed_users_df, warehouse),
        copies=2,
    )
    assert_same_rows(
        warehouse["chat_intent_counts"].read(),
        chat.intent_counts(shop.table("chat_messages"), allowed_users_df),
    )


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        make_arrow_table("shop_orders", [make_order(1, 2), make_order(2, 3)]),
        tmp_path / "landing" / "orders.parquet",
    )
    query = streaming.start_daily_shop_stats_stream(
        stream_files(spark, str(tmp_path / "landing"), table_schema("shop_orders")),
        warehouse,
        "1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive and collect_sorted_tuples(
            warehouse["daily_shop_stats"].read(), "revenue", "aov"
        ) == [(5, 2)]
    finally:
        query.stop()
