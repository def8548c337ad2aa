"""Detect orders that no daily run has reported, so the affected days can be rerun.

A run only includes the orders for its report date that had arrived when it started. Orders are left-joined to runs,
and an order is unreported if no matching run starts within the wait interval. In streaming mode the join keeps state
only for rows that can still match. It emits an unmatched order once both streams have passed its deadline, so a
lagging stream causes no false alerts. Across a restart Spark retains only the slower stream's watermark, so alerts
resume once both streams have delivered new data.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from storetally.columns import SHOP_TIME_ZONE
from storetally.daily import day_orders
from storetally.inputs import table_schema
from storetally.scaling import STREAM_SALT_BUCKETS
from storetally.shared_sql import DAY_ORDERS
from storetally.storage import Warehouse, temporary_table

WAIT = timedelta(days=2)
# Watermark delay: rows from the same second may arrive in different micro-batches.
TRAILING_SECONDS = 1
ORDER = ("seq", "report_date", "amount", "fetched_at")
CLOCKS = ("fetched_at", "started_at")


def get_order_arrivals(orders: DataFrame, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Return the orders that count toward a report day, with their ``seq`` and ``fetched_at``."""
    return day_orders(orders, tz, keep=("seq", "fetched_at")).select(*ORDER)


def _with_watermark(rows: DataFrame, name: str, time_col: str) -> DataFrame:
    event_time_df = rows.withColumn(name, timestamp_seconds(unix_seconds(time_col)))
    return event_time_df.withWatermark(name, f"{TRAILING_SECONDS} seconds")


def find_unmatched_orders(
    arrivals: DataFrame, runs: DataFrame, wait: timedelta = WAIT
) -> DataFrame:
    """Return the :func:`get_order_arrivals` rows with no run for their day starting within ``wait`` after arrival.

    Accepts batch DataFrames or two streams. The join key is salted to spread each day's orders across tasks, and runs
    are replicated to every salt bucket.
    """
    salted_orders = arrivals.withColumn(
        "split", pmod(F.hash("seq"), lit(STREAM_SALT_BUCKETS))
    )
    run_salt = explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1))).alias(
        "run_split"
    )
    replicated_runs = runs.select(
        col("report_date").alias("run_date"), "started_at", run_salt
    )
    join_condition = (
        (col("report_date") == col("run_date"))
        & (col("split") == col("run_split"))
        & col("started").between(col("fetched"), col("fetched") + lit(wait))
        & (unix_micros("fetched_at") <= unix_micros("started_at"))
    )
    orders_df = _with_watermark(salted_orders, "fetched", "fetched_at")
    runs_df = _with_watermark(replicated_runs, "started", "started_at")
    return (
        orders_df.join(runs_df, join_condition, "left")
        .filter(isnull("run_date"))
        .select(*ORDER)
    )


def find_overdue_orders(
    arrivals: DataFrame, runs: DataFrame, wait: timedelta = WAIT
) -> DataFrame:
    """Return the batch :func:`find_unmatched_orders` rows whose deadline both inputs have passed, as a stream would."""
    deadline = unix_seconds("fetched_at") + int(wait.total_seconds()) + TRAILING_SECONDS

    def is_past_deadline(df: DataFrame, time_col: str) -> Column:
        return df.agg(F.max(unix_seconds(time_col))).scalar() > deadline

    is_overdue = is_past_deadline(arrivals, "fetched_at") & is_past_deadline(
        runs, "started_at"
    )
    return find_unmatched_orders(arrivals, runs, wait).filter(is_overdue)


def get_days_to_rerun(unreported_orders: DataFrame) -> DataFrame:
    """Aggregate unreported orders by day: order count, revenue and latest arrival time."""
    return unreported_orders.groupBy("report_date").agg(
        count("*").alias("unreported_orders"),
        F.sum("amount").alias("unreported_revenue"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# --- Streaming alerts -------------------------------------------------------------------------------------------------


def build_alert_events(
    arrivals: DataFrame, runs: DataFrame, wait: timedelta = WAIT
) -> DataFrame:
    """Union the unmatched orders, flagged as ``overdue``, with the rows of both input streams."""
    overdue = find_unmatched_orders(arrivals, runs, wait).withColumn(
        "overdue", lit(True)
    )
    input_events = arrivals.unionByName(
        runs.select("started_at"), allowMissingColumns=True
    ).withColumn("overdue", lit(False))
    return input_events.unionByName(overdue, allowMissingColumns=True)


def store_alerts(events: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Idempotently append the alerts in one :func:`build_alert_events` micro-batch to ``unreported_orders``.

    Each stream should arrive in event-time order. The join cannot evaluate an order that arrives behind the watermark,
    so it is stored immediately as ``delivered_late``. Out-of-order data can therefore cause an unnecessary rerun, but
    never a missed order.
    """
    table = warehouse["unreported_orders"]
    with temporary_table(events) as rows:
        previous_max = {time_col: table.note(time_col, 0) for time_col in CLOCKS}
        is_late = (
            unix_seconds("fetched_at") <= min(previous_max.values()) - TRAILING_SECONDS
        )
        alerts = rows.filter(col("overdue") | is_late).select(
            *ORDER, (~col("overdue")).alias("delivered_late")
        )
        batch_max = rows.agg(
            *(F.max(unix_seconds(time_col)).alias(time_col) for time_col in CLOCKS)
        ).first()
        table.append(
            alerts,
            batch,
            **{
                time_col: max(previous_max[time_col], batch_max[time_col] or 0)
                for time_col in CLOCKS
            },
        )


def read_days_to_rerun(warehouse: Warehouse) -> DataFrame:
    """Apply :func:`get_days_to_rerun` to the stored alerts, deduplicating orders that are both late and overdue."""
    return get_days_to_rerun(
        warehouse["unreported_orders"].read().select(*ORDER).distinct()
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def unreported_order_days(
    spark: SparkSession, data_dir: str, wait_hours: int = 48
) -> DataFrame:
    """Find days with orders that no run reported within ``wait_hours`` of arrival, including days with no runs."""
    orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    return get_days_to_rerun(
        find_overdue_orders(
            get_order_arrivals(orders), runs, timedelta(hours=wait_hours)
        )
    )


# --- DuckDB reference query used by the tests -------------------------------------------------------------------------

UNREPORTED_ORDER_DAYS = f"""
WITH {DAY_ORDERS}, waiting AS (SELECT *, epoch_us(fetched_at) // 1000000 + 48 * 3600 AS deadline FROM day_orders)
SELECT report_date, count(*) AS unreported_orders, sum(amount)::BIGINT AS unreported_revenue,
    max(fetched_at)::TIMESTAMPTZ AS last_fetched_at
FROM waiting
WHERE deadline + 1 < (SELECT epoch_us(max(fetched_at)) // 1000000 FROM day_orders)
    AND deadline + 1 < (SELECT epoch_us(max(started_at)) // 1000000 FROM daily_runs)
    AND NOT EXISTS (
        SELECT 1 FROM daily_runs run WHERE run.report_date = waiting.report_date
            AND started_at >= fetched_at AND epoch_us(started_at) // 1000000 <= deadline
    )
GROUP BY report_date"""
