"""Structured Streaming jobs that incrementally update warehouse tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from storetally.chat import INTENT_RULES, IntentRules, intent_counts, routed_questions
from storetally.chat_replies import answer_new_messages
from storetally.columns import SHOP_TIME_ZONE
from storetally.customers import customer_summary, purchases
from storetally.daily import day_orders, reconcile_feeds, totals_per_day
from storetally.day_closing import (
    ALLOWANCE,
    with_closing_times,
    closing_events,
    store_closings,
)
from storetally.inputs import LINE_FIELDS, oms_schema, table_schema
from storetally.live_customers import apply_order_changes, order_changes
from storetally.orders import order_states
from storetally.products import running_product_totals
from storetally.rerun_alerts import (
    WAIT,
    build_alert_events,
    get_order_arrivals,
    store_alerts,
)
from storetally.sales import refresh_sales
from storetally.storage import Folder, Warehouse

# --- Micro-batch sinks for warehouse tables ---------------------------------------------------------------------------

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS_FILE = "first_start.json"


class SettingsChanged(ValueError):
    """Raised when a stream restarts with settings that differ from those its state was built with."""


def record_or_validate_settings(
    warehouse: Warehouse, stream_name: str, **settings: object
) -> None:
    """Record the settings a stream's state depends on at first start; raise ``SettingsChanged`` if they change.

    Spark only detects state schema changes. Increasing the allowed lateness would reopen days that are already
    published, and changing the time zone would aggregate orders across inconsistent day boundaries.
    """
    settings_dir = Folder(
        warehouse.spark, warehouse.progress_path(stream_name)
    ).sibling(".settings")
    current_settings = {name: str(value) for name, value in settings.items()}
    if not settings_dir.exists(SETTINGS_FILE):
        settings_dir.create_json(SETTINGS_FILE, current_settings)
    elif (
        initial_settings := settings_dir.read_json(SETTINGS_FILE)
    ) != current_settings:
        raise SettingsChanged(
            f"{stream_name} was started with {initial_settings}; follow it into a new warehouse to use {current_settings}"
        )


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from the named stream's checkpoint.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it stops after processing the
    available data. The last micro-batch can be replayed on restart, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.progress_path(stream_name))
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def upsert_changes(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    interval: str | None,
    delete_when: Column | None = None,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that change in each micro-batch.

    Rows contain running totals rather than deltas, so replaying a batch is idempotent. The state grows with the
    data, so it is kept in RocksDB rather than on the heap, unless the session already configures a state store.
    """
    target = warehouse[table_name]
    with _use_rocksdb_state_store(aggregated_df.sparkSession):
        return start_foreach_batch(
            aggregated_df,
            warehouse,
            table_name,
            lambda batch_df, _: target.upsert(batch_df, delete_when),
            interval,
        )


def upsert_daily_aggregates(
    daily_df: DataFrame, warehouse: Warehouse, table_name: str, interval: str | None
) -> StreamingQuery:
    """Like :func:`upsert_changes` for an aggregate with one row per day, whose state is small enough for the heap."""
    target = warehouse[table_name]
    return start_foreach_batch(
        daily_df,
        warehouse,
        table_name,
        lambda batch_df, _: target.upsert(batch_df),
        interval,
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store. Queries copy the session config at start, so it can be reset."""
    unset_keys = [
        key for key in ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


# --- Streaming queries. Each converges to the same result as its batch equivalent -------------------------------------
# Only day closing and rerun alerts use watermarks. In the other queries, late data updates its day or customer with no
# lateness limit, so the state holds one small row per day, customer, product, order or message ID.

# Source file schema for each target table. Order item schemas include only the fields in use.
STREAM_INPUTS = {
    "daily_shop_stats": partial(table_schema, "shop_orders"),
    "customer_summary": partial(table_schema, "shop_orders"),
    "live_customers": partial(table_schema, "shop_orders"),
    "closed_days": partial(table_schema, "shop_orders"),
    "ad_shop_days": partial(table_schema, "shop_orders"),
    "unreported_orders": partial(table_schema, "shop_orders"),
    "product_totals": partial(table_schema, "stored_sales"),
    "product_sales": partial(oms_schema, LINE_FIELDS),
    "shipping_backlog": partial(oms_schema, ["qty"]),
    "chat_intent_counts": partial(table_schema, "chat_messages"),
    "chat_answers": partial(table_schema, "chat_messages"),
}


def start_daily_shop_stats_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    tz: str = SHOP_TIME_ZONE,
) -> StreamingQuery:
    """Update ``daily_shop_stats`` from a stream of storefront orders. The state holds only one row per day."""
    daily_df = totals_per_day(day_orders(orders, tz))
    record_or_validate_settings(warehouse, "daily_shop_stats", tz=tz)
    return upsert_daily_aggregates(daily_df, warehouse, "daily_shop_stats", interval)


def start_customers_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    tz: str = SHOP_TIME_ZONE,
) -> StreamingQuery:
    """Update ``customer_summary`` from a stream of all storefront orders."""
    summary_df = customer_summary(purchases(orders, tz))
    record_or_validate_settings(warehouse, "customer_summary", tz=tz)
    return upsert_changes(summary_df, warehouse, "customer_summary", interval)


def start_corrections_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    tz: str = SHOP_TIME_ZONE,
) -> StreamingQuery:
    """Update ``live_customers`` from a stream of order versions, counting only the latest version of each order."""
    write_batch = partial(apply_order_changes, warehouse=warehouse)
    record_or_validate_settings(warehouse, "live_customers", tz=tz)
    with _use_rocksdb_state_store(orders.sparkSession):
        return start_foreach_batch(
            order_changes(orders, tz),
            warehouse,
            "live_customers",
            write_batch,
            interval,
        )


def start_day_closing_stream(
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    allowance: timedelta = ALLOWANCE,
    tz: str = SHOP_TIME_ZONE,
) -> StreamingQuery:
    """Publish each day to ``closed_days`` after its allowed lateness elapses; route later rows to ``late_orders``."""
    events_df = closing_events(with_closing_times(orders, allowance, tz))
    write_batch = partial(store_closings, warehouse=warehouse)
    record_or_validate_settings(warehouse, "closed_days", allowance=allowance, tz=tz)
    return start_foreach_batch(
        events_df, warehouse, "closed_days", write_batch, interval, mode="append"
    )


def start_reconciliation_stream(
    runs: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    tz: str = SHOP_TIME_ZONE,
) -> StreamingQuery:
    """Update ``ad_shop_days`` from the daily run and order streams. Neither stream blocks the other."""
    daily_df = reconcile_feeds(runs, day_orders(orders, tz))
    record_or_validate_settings(warehouse, "ad_shop_days", tz=tz)
    return upsert_daily_aggregates(daily_df, warehouse, "ad_shop_days", interval)


def start_rerun_alerts_stream(
    runs: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    timeout: timedelta = WAIT,
    tz: str = SHOP_TIME_ZONE,
) -> StreamingQuery:
    """Join the order and daily run streams, writing orders unmatched after ``timeout`` to ``unreported_orders``."""
    events_df = build_alert_events(get_order_arrivals(orders, tz), runs, timeout)
    write_batch = partial(store_alerts, warehouse=warehouse)
    record_or_validate_settings(warehouse, "unreported_orders", wait=timeout, tz=tz)
    with _use_rocksdb_state_store(orders.sparkSession):
        return start_foreach_batch(
            events_df,
            warehouse,
            "unreported_orders",
            write_batch,
            interval,
            mode="append",
        )


def start_product_totals_stream(
    order_lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update ``product_totals`` from a stream of order lines."""
    return upsert_changes(
        running_product_totals(order_lines), warehouse, "product_totals", interval
    )


def start_shipping_backlog_stream(
    orders: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update ``shipping_backlog`` from a stream of order versions, deleting orders no longer awaiting shipment."""
    return upsert_changes(
        order_states(orders), warehouse, "shipping_backlog", interval, ~col("waiting")
    )


def start_sales_stream(
    extracts: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update ``product_sales`` from a stream of order extracts. The target table is the only state."""

    def refresh_batch(batch_df: DataFrame, _: int) -> None:
        refresh_sales(batch_df, warehouse)

    return start_foreach_batch(
        extracts, warehouse, "product_sales", refresh_batch, interval
    )


def start_chat_intents_stream(
    messages: DataFrame,
    allowed_users: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    tz: str = SHOP_TIME_ZONE,
    rules: IntentRules = INTENT_RULES,
) -> StreamingQuery:
    """Update ``chat_intent_counts`` from a stream of chat requests, deduplicating messages."""
    record_or_validate_settings(warehouse, "chat_intent_counts", tz=tz)
    return upsert_changes(
        intent_counts(messages, allowed_users, rules, tz),
        warehouse,
        "chat_intent_counts",
        interval,
    )


def start_chat_answers_stream(
    messages: DataFrame,
    allowed_users: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    rules: IntentRules = INTENT_RULES,
) -> StreamingQuery:
    """Write answers to incoming questions to ``chat_answers``, using the latest table snapshots for each micro-batch.

    The target table is the only state: messages already in it are skipped.
    """

    def answer_batch(batch_df: DataFrame, _: int) -> None:
        answer_new_messages(routed_questions(batch_df, allowed_users, rules), warehouse)

    return start_foreach_batch(
        messages, warehouse, "chat_answers", answer_batch, interval
    )
