"""Daily close: publish each shop day's final totals exactly once and record late-arriving orders separately.

A day closes when its allowed lateness has elapsed in event time, measured by the maximum ``fetched_at`` in the feed.
Until then it is an event-time window in the stream's state. When the watermark reaches the window's end, Spark
emits it and evicts its state. Windows use fetch time rather than order time, so an order incorrectly dated in the
future cannot close a day early.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    make_interval,
    row_number,
    session_window,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_seconds,
    when,
)

from storetally.columns import (
    SECONDS_PER_DAY,
    SHOP_TIME_ZONE,
    epoch_to_local_date,
    local_date,
    null_to_zero,
)
from storetally.inputs import table_schema
from storetally.shared_sql import DAY_ORDERS
from storetally.storage import Folder, Warehouse, temporary_table

ALLOWANCE = timedelta(days=2)
TIMELY = ("order_count", "revenue")
LATE = ("late_orders", "late_revenue")


def closing_epoch_second(
    day: Column, allowance: timedelta = ALLOWANCE, tz: str = SHOP_TIME_ZONE
) -> Column:
    """Return a local day's closing time in epoch seconds: its end plus the allowed lateness in whole seconds."""
    midnight = timestamp_seconds((unix_date(day).cast("bigint") + 1) * SECONDS_PER_DAY)
    return unix_seconds(to_utc_timestamp(midnight, tz)) + int(allowance.total_seconds())


def with_closing_times(
    orders: DataFrame, allowance: timedelta = ALLOWANCE, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Derive each order's ``order_date`` and closing time (``closes``), both null if it is excluded from daily totals.

    ``clock`` is the fetch time rounded down to the most recent closing time, so an order is late if
    ``clock >= closes``. This coarse event time lets each task pre-aggregate a day's orders before the shuffle.
    """
    amount = col("payment.payment_amount")
    order_date = when(amount > 0, epoch_to_local_date(col("order_time"), tz))
    oldest_open_day = local_date(
        timestamp_seconds(unix_seconds("fetched_at") - int(allowance.total_seconds())),
        tz,
    )
    return orders.select(
        "seq",
        "fetched_at",
        order_date.alias("order_date"),
        amount.alias("amount"),
        closing_epoch_second(order_date, allowance, tz).alias("closes"),
        closing_epoch_second(date_sub(oldest_open_day, 1), allowance, tz).alias(
            "clock"
        ),
    )


def closing_events(orders: DataFrame) -> DataFrame:
    """Union a :func:`with_closing_times` stream with one row of totals per day, emitted when the day closes."""
    # Each order's session window ends when its day closes, so a day's windows merge. Zero-length windows are dropped.
    gap_duration = make_interval(secs=greatest(col("closes") - col("clock"), lit(0)))
    daily_totals = (
        orders.withColumn("fetched", timestamp_seconds("clock"))
        .withWatermark("fetched", "0 seconds")
        .groupBy("order_date", session_window("fetched", gap_duration))
        .agg(count("*").alias("order_count"), F.sum("amount").alias("revenue"))
    )
    return orders.unionByName(
        daily_totals.drop("session_window"), allowMissingColumns=True
    )


def store_closings(events: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Idempotently append a micro-batch of :func:`closing_events` to ``closed_days`` and ``late_orders``.

    Rows should arrive in ``fetched_at`` order. A row fetched on time but delivered after its day was published is
    not lost to the watermark: it is also written to ``late_orders``, flagged as ``delivered_late``.
    """
    late_table = warehouse["late_orders"]
    with temporary_table(events) as rows:
        closed = rows.filter(isnotnull("order_count")).select("order_date", *TIMELY)
        warehouse["closed_days"].append(closed, batch)

        watermark = late_table.note("clock", 0)
        on_time = col("clock") < col("closes")
        # Days closing in this batch already include its rows. One row per day, so safe to broadcast.
        delivered_late = rows.filter(on_time & (col("closes") <= watermark)).join(
            broadcast(closed), "order_date", "left_anti"
        )
        late_orders = rows.filter(~on_time).unionByName(delivered_late)
        late_orders = late_orders.select(
            "seq", "order_date", "amount", "fetched_at", on_time.alias("delivered_late")
        )
        late_table.append(
            late_orders,
            batch,
            clock=max(watermark, rows.agg(F.max("clock")).first()[0] or 0),
        )


def read_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Read each day's on-time and late order counts and revenue, with a ``closed`` flag.

    Running totals for open days are read from the streaming state store.
    """
    late_orders = (
        warehouse["late_orders"]
        .read()
        .select("order_date", lit(1), "amount")
        .toDF("order_date", *LATE)
    )
    published = warehouse["closed_days"].read()
    dfs = [df.withColumn("closed", lit(True)) for df in (published, late_orders)]

    checkpoint_path = warehouse.progress_path("closed_days")
    if Folder(warehouse.spark, f"{checkpoint_path}/commits").names():
        state = warehouse.spark.read.format("statestore").load(checkpoint_path)
        running_totals = state.select(
            "key.order_date", "value.count", "value.sum"
        ).toDF("order_date", *TIMELY)
        dfs.append(
            running_totals.join(published, "order_date", "left_anti").withColumn(
                "closed", lit(False)
            )
        )

    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sums = (null_to_zero(F.sum(name)).alias(name) for name in (*TIMELY, *LATE))
    return combined.groupBy("order_date").agg(F.max("closed").alias("closed"), *sums)


# --- Late order restatements ------------------------------------------------------------------------------------------


def restatements(
    published: DataFrame, late_orders: DataFrame, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Restate closed days to include their late orders, with one row per order date and booking date.

    Published days are immutable, so late orders are booked on their local fetch date, ``booked_on``. The ``restated``
    metrics are the published totals plus cumulative bookings, and the last ``revision`` equals the day's true total.
    A day with only late orders has published totals of 0. After the first aggregation, row counts are bounded by the
    number of date pairs.
    """
    bookings = late_orders.groupBy(
        "order_date", local_date("fetched_at", tz).alias("booked_on")
    ).agg(count("*").alias("late_orders"), F.sum("amount").alias("late_revenue"))
    cumulative_window = Window.partitionBy("order_date").orderBy("booked_on")
    # One row per day, so safe to broadcast.
    return bookings.join(broadcast(published), "order_date", "left").select(
        "order_date",
        row_number().over(cumulative_window).alias("revision"),
        "booked_on",
        null_to_zero("order_count").alias("published_orders"),
        null_to_zero("revenue").alias("published_revenue"),
        *LATE,
        (
            null_to_zero("order_count") + F.sum("late_orders").over(cumulative_window)
        ).alias("restated_orders"),
        (null_to_zero("revenue") + F.sum("late_revenue").over(cumulative_window)).alias(
            "restated_revenue"
        ),
    )


def read_restatements(warehouse: Warehouse, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Compute :func:`restatements` from the stream's ``closed_days`` and ``late_orders`` tables."""
    return restatements(
        warehouse["closed_days"].read(), warehouse["late_orders"].read(), tz
    )


def closed_day_restatements(
    spark: SparkSession,
    data_dir: str,
    allowance_days: float = ALLOWANCE.days,
    tz: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Book late orders on their fetch date and cumulatively restate each closed day's order count and revenue."""
    orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    dated_orders = with_closing_times(orders, timedelta(allowance_days), tz)
    on_time = col("clock") < col("closes")
    on_time_by_day = dated_orders.filter(on_time).groupBy("order_date")
    published = on_time_by_day.agg(
        count("*").alias("order_count"), F.sum("amount").alias("revenue")
    )
    return restatements(published, dated_orders.filter(~on_time), tz)


# --- Tuning the allowed lateness --------------------------------------------------------------------------------------


def allowance_outcomes(orders: DataFrame, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Compute late orders, late revenue, late revenue share and incomplete days for each allowed lateness.

    Returns one row per integer ``allowance_days`` that is the minimum for some order to be on time, so a value between
    two rows behaves like the lower one. Tasks pre-aggregate orders by day and delay, so later stages scale with the
    date range rather than the order count.
    """
    dated_orders = with_closing_times(orders, timedelta(0), tz).filter(
        isnotnull("order_date")
    )
    days_late = (
        floor((unix_seconds("fetched_at") - col("closes")) / SECONDS_PER_DAY) + 1
    )
    delays = dated_orders.groupBy(
        "order_date", greatest(days_late, lit(0)).alias("allowance_days")
    ).agg(count("*").alias("orders"), F.sum("amount").alias("revenue"))
    is_max_delay = col("allowance_days") == F.max("allowance_days").over(
        Window.partitionBy("order_date")
    )
    flagged = delays.withColumn("days", is_max_delay.cast("int"))
    totals = flagged.groupBy("allowance_days").agg(
        *(F.sum(name).alias(name) for name in ("orders", "revenue", "days"))
    )

    allowance_window = Window.orderBy(desc("allowance_days"))
    late_window = allowance_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = allowance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    late_revenue = null_to_zero(F.sum("revenue").over(late_window))
    return totals.select(
        "allowance_days",
        null_to_zero(F.sum("orders").over(late_window)).alias("late_orders"),
        late_revenue.alias("late_revenue"),
        (late_revenue / F.sum("revenue").over(full_window)).alias("late_revenue_share"),
        null_to_zero(F.sum("days").over(late_window)).alias("incomplete_days"),
    )


def closing_allowance_tradeoff(
    spark: SparkSession, data_dir: str, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Report how many orders would be late under each allowed lateness, to help choose how long days stay open."""
    orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    return allowance_outcomes(orders, tz)


# --- DuckDB reference queries that the tests compare against ----------------------------------------------------------

CLOSING_ALLOWANCE_TRADEOFF = f"""
WITH {DAY_ORDERS}, delayed AS (
    SELECT *, greatest((make_timestamp(epoch_us(fetched_at)) + INTERVAL 9 HOUR)::DATE - report_date, 0) AS needed
    FROM day_orders
)
SELECT allowance_days, count(amount) AS late_orders, coalesce(sum(amount), 0)::BIGINT AS late_revenue,
    late_revenue / (SELECT sum(amount) FROM day_orders) AS late_revenue_share,
    count(DISTINCT report_date) AS incomplete_days
FROM (SELECT DISTINCT needed AS allowance_days FROM delayed) LEFT JOIN delayed ON needed > allowance_days
GROUP BY allowance_days"""

_CLOCKED = f"""{DAY_ORDERS}, clocked AS (
    SELECT *, epoch_us((report_date + 3)::TIMESTAMP - INTERVAL 9 HOUR) AS closes, epoch_us(fetched_at) >= closes AS late
    FROM day_orders
)"""

CLOSED_DAY_RESTATEMENTS = f"""
WITH {_CLOCKED}, fetched AS (
    SELECT *, (make_timestamp(epoch_us(fetched_at)) + INTERVAL 9 HOUR)::DATE AS fetched_on FROM clocked
)
SELECT report_date AS order_date, row_number() OVER (PARTITION BY report_date ORDER BY booked_on)::INT AS revision,
    booked_on, count(*) FILTER (NOT late) AS published_orders,
    coalesce(sum(amount) FILTER (NOT late), 0)::BIGINT AS published_revenue,
    count(*) FILTER (fetched_on = booked_on) AS late_orders,
    sum(amount) FILTER (fetched_on = booked_on)::BIGINT AS late_revenue,
    count(*) AS restated_orders, sum(amount)::BIGINT AS restated_revenue
FROM (SELECT DISTINCT report_date, fetched_on AS booked_on FROM fetched WHERE late) JOIN fetched USING (report_date)
WHERE fetched_on <= booked_on GROUP BY report_date, booked_on"""

DAY_FIGURES = f"""
WITH {_CLOCKED}
SELECT report_date AS order_date, min(closes) <= (SELECT epoch_us(max(fetched_at)) FROM shop_orders) AS closed,
    count(*) FILTER (NOT late) AS order_count, coalesce(sum(amount) FILTER (NOT late), 0)::BIGINT AS revenue,
    count(*) FILTER (late) AS late_orders, coalesce(sum(amount) FILTER (late), 0)::BIGINT AS late_revenue
FROM clocked GROUP BY report_date"""
