"""Daily job that compares actual shop orders with the metrics reported by the ad platform."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from storetally.ads import account_metrics, replace_campaign_days, shop_roas
from storetally.analyses import upsert_briefing_analyses, upsert_competitor_analyses
from storetally.columns import (
    LAST_EPOCH_SECOND,
    SHOP_TIME_ZONE,
    epoch_to_local_date,
    is_known_time,
    is_stale,
    within_padded_date_range,
    null_to_zero,
    render,
    truncate,
    rounded_ratio,
)
from storetally.competitors import replace_competitor_days
from storetally.inputs import (
    empty_table,
    has_table,
    latest_runs,
    split_reruns,
    table_schema,
)
from storetally.products import sales_coverage
from storetally.shared_sql import (
    DAY_ORDERS,
    RUNS,
    STATS,
    amount_per_unit,
    with_shop_metrics,
)
from storetally.storage import Warehouse, checkpoint, materialize, run_steps

log = logging.getLogger(__name__)

# --- Daily metrics ----------------------------------------------------------------------------------------------------

AD_FIGURES = (
    "spend",
    "ad_roas",
    "ad_purchases",
    "ad_cpa",
    "ad_revenue",
    "clicks",
    "impressions",
    "ctr",
    "add_to_cart",
)
SHOP_FIGURES = ("shop_order_count", "shop_revenue", "shop_aov")
RECENT_DAYS = 7
MICROSECONDS_PER_HOUR = 3_600_000_000


def day_orders(
    orders: DataFrame, tz: str = SHOP_TIME_ZONE, keep: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the orders that count toward daily revenue, with their local ``report_date`` and the ``keep`` columns.

    Orders need a positive amount and a valid order time. Unlike customer totals, daily metrics ignore the payment time.
    """
    order_time = col("order_time")
    amount = col("payment.payment_amount")
    return orders.filter((amount > 0) & is_known_time(order_time)).select(
        epoch_to_local_date(order_time, tz).alias("report_date"),
        amount.alias("amount"),
        *keep,
    )


def day_orders_for(
    days: DataFrame, orders: DataFrame, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Return :func:`day_orders` for the padded date range of ``days``, so the scan can skip data outside it."""
    first, last = days.agg(F.min("report_date"), F.max("report_date")).first()
    return day_orders(
        orders.filter(
            within_padded_date_range(col("order_time"), first, last)
            if first
            else lit(False)
        ),
        tz,
    )


def _count_and_sum() -> list[Column]:
    return [count("*").alias("order_count"), F.sum("amount").alias("revenue")]


def totals_per_day(dated_orders: DataFrame) -> DataFrame:
    """Aggregate :func:`day_orders` into daily order count, revenue and average order value (batch or streaming)."""
    daily_totals = dated_orders.groupBy(col("report_date").alias("order_date")).agg(
        *_count_and_sum()
    )
    return daily_totals.withColumn(
        "aov", rounded_ratio(col("revenue"), col("order_count")).cast("bigint")
    )


def _join_ad_and_shop_stats(
    accounts: DataFrame, shop: DataFrame, key: str
) -> DataFrame:
    order_count = null_to_zero("order_count")
    revenue = null_to_zero("revenue")
    return accounts.join(shop, key, "left").select(
        "report_date",
        "run_id",
        "has_ads",
        "spend",
        col("roas").alias("ad_roas"),
        col("purchases").alias("ad_purchases"),
        col("cpa").alias("ad_cpa"),
        col("purchase_value").alias("ad_revenue"),
        "clicks",
        "impressions",
        "ctr",
        "add_to_cart",
        (order_count > 0).alias("has_shop"),
        order_count.alias("shop_order_count"),
        revenue.alias("shop_revenue"),
        rounded_ratio(revenue, order_count).alias("shop_aov"),
        shop_roas(revenue, col("spend")).alias("shop_roas"),
        col("started_at").alias("created_at"),
    )


def daily_stats(runs: DataFrame, dated_orders: DataFrame) -> DataFrame:
    """Join the ad metrics of each report day's latest run with that day's order totals. Missing metrics are zero."""
    # One row per calendar day, so safe to broadcast.
    shop_totals = broadcast(dated_orders.groupBy("report_date").agg(*_count_and_sum()))
    return _join_ad_and_shop_stats(
        account_metrics(latest_runs(runs)), shop_totals, "report_date"
    )


def stats_at_run_start(runs: DataFrame, dated_orders: DataFrame) -> DataFrame:
    """Compute point-in-time :func:`daily_stats` for each run, counting only the orders fetched by its start time."""
    run_starts = runs.select("run_id", "report_date", "started_at")
    fetched = dated_orders.join(run_starts, "report_date").filter(
        col("fetched_at") <= col("started_at")
    )
    return _join_ad_and_shop_stats(
        account_metrics(runs),
        fetched.groupBy("run_id").agg(*_count_and_sum()),
        "run_id",
    )


def totals_per_crawl(dated_orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by day and ``crawl_id``."""
    return dated_orders.groupBy("report_date", "crawl_id").agg(*_count_and_sum())


def landed_stats(
    days: DataFrame, accounts: DataFrame, crawl_totals: DataFrame
) -> DataFrame:
    """Compute :func:`daily_stats` for days without a run, from their account rows and :func:`totals_per_crawl`."""
    shop = crawl_totals.groupBy("report_date").agg(
        *(F.sum(name).alias(name) for name in ("order_count", "revenue"))
    )
    null_run_columns = {
        "run_id": lit(None).cast("bigint"),
        "started_at": lit(None).cast("timestamp"),
    }
    ad_metrics = days.join(accounts, "report_date", "left").withColumn(
        "has_ads", isnotnull("spend")
    )
    return _join_ad_and_shop_stats(
        ad_metrics.fillna(0).withColumns(null_run_columns), shop, "report_date"
    )


def coalesce_with_stored_stats(stats: DataFrame, stored: DataFrame) -> DataFrame:
    """Fill each day's missing ad or shop metrics with the stored values instead of zeros."""
    joined = stats.join(
        stored.select("report_date", struct("*").alias("stored")), "report_date", "left"
    )
    columns_by_flag = {
        "has_ads": ("has_ads", *AD_FIGURES),
        "has_shop": ("has_shop", *SHOP_FIGURES),
    }
    merged_columns = {
        name: coalesce(when(~col(flag), col(f"stored.{name}")), name)
        for flag, names in columns_by_flag.items()
        for name in names
    }
    roas = shop_roas(col("shop_revenue"), col("spend"))
    return (
        joined.withColumns(merged_columns).withColumn("shop_roas", roas).drop("stored")
    )


def missing_days(stats: DataFrame) -> DataFrame:
    """Return the dates missing between the first and last ``report_date``."""
    date_range = stats.agg(
        sequence(F.min("report_date"), F.max("report_date")).alias("days")
    )
    return date_range.select(explode("days").alias("report_date")).join(
        stats, "report_date", "left_anti"
    )


def nullable_shop_metrics() -> list[Column]:
    """Return the shop metric columns, null on days without orders, for which reports omit the shop section."""
    return [when(col("has_shop"), col(name)).alias(name) for name in SHOP_FIGURES]


def order_gap() -> Column:
    """Return the shop order count minus the ad-attributed purchases, which are truncated to an integer."""
    return col("shop_order_count") - truncate(col("ad_purchases"))


def gaps_per_day(stats: DataFrame) -> DataFrame:
    """Compute the gap between shop orders and ad-attributed purchases, and its direction, for each day with orders."""
    gap = order_gap()
    direction = when(gap > 0, "above").when(gap < 0, "below").otherwise("equal")
    return stats.filter(col("has_shop")).select(
        "report_date",
        "shop_order_count",
        "ad_purchases",
        gap.alias("gap"),
        direction.alias("direction"),
    )


def reconcile_feeds(runs: DataFrame, dated_orders: DataFrame) -> DataFrame:
    """Combine each day's latest ad metrics and order totals, either of which may be missing (batch or streaming).

    This is a full outer join on date, implemented as a union and one aggregation. A stream-stream join would delay a
    day until both watermarks had passed it, so a stalled feed would block the other, and it would drop late rows.
    The aggregation keeps one state row per day, and each task pre-aggregates its orders before the shuffle.
    """
    metrics = {
        "has_ads": "has_ads",
        "spend": "spend",
        "ad_roas": "roas",
        "ad_purchases": "purchases",
        "ad_cpa": "cpa",
    }
    combined = account_metrics(runs).unionByName(
        dated_orders.select("report_date", "amount"), allowMissingColumns=True
    )
    daily_metrics = combined.groupBy("report_date").agg(
        F.max("run_id").alias("run_id"),
        *(max_by(source, "run_id").alias(name) for name, source in metrics.items()),
        count("amount").alias("shop_order_count"),
        null_to_zero(F.sum("amount")).alias("shop_revenue"),
    )
    order_count = col("shop_order_count")
    revenue = col("shop_revenue")
    return daily_metrics.fillna(
        dict.fromkeys(metrics, 0.0) | {"has_ads": False}
    ).select(
        "*",
        rounded_ratio(revenue, order_count).alias("shop_aov"),
        shop_roas(revenue, col("spend")).alias("shop_roas"),
        when(order_count > 0, order_gap()).alias("gap"),
    )


def late_orders(runs: DataFrame, dated_orders: DataFrame) -> DataFrame:
    """Summarize the orders that arrived after each day's latest run started, including the maximum delay in hours."""
    # One row per calendar day, so safe to broadcast.
    run_starts = latest_runs(runs.select("report_date", "run_id", "started_at"))
    delay_micros = unix_micros("fetched_at") - unix_micros("started_at")
    daily_totals = (
        dated_orders.join(broadcast(run_starts), "report_date")
        .groupBy("report_date")
        .agg(
            *_count_and_sum(),
            count_if(delay_micros > 0).alias("late_orders"),
            F.sum(when(delay_micros > 0, col("amount"))).alias("late_revenue"),
            floor(
                F.max(when(delay_micros > 0, delay_micros)) / MICROSECONDS_PER_HOUR
            ).alias("max_delay_hours"),
        )
    )
    audit = run_starts.drop("started_at").join(daily_totals, "report_date", "left")
    return audit.fillna(0, ["order_count", "revenue", "late_orders", "late_revenue"])


def latest_stats(stats: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Return the most recent stored days, which need not be consecutive."""
    return stats.orderBy(desc("report_date")).limit(days)


def recent_stats(
    runs: DataFrame,
    orders: DataFrame,
    days: int = RECENT_DAYS,
    tz: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Compute :func:`daily_stats` for the most recent report days, using only their orders."""
    recent_runs = latest_stats(latest_runs(runs), days)
    return daily_stats(recent_runs, day_orders_for(recent_runs, orders, tz))


def period_coverage(first: Column, last: Column, days: Column) -> Column:
    """Format a label with the date range and the number of stored days in it."""
    return when(days == 1, render("{last} 하루", last=last)).otherwise(
        render("{first} ~ {last} ({days}일간)", first=first, last=last, days=days)
    )


def days_with_revenue(stats: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Filter the most recent stored days to those with revenue, labeled with the period covered before filtering."""
    period_window = Window.partitionBy()
    day_count = count("*").over(period_window).cast("int")
    label = period_coverage(
        F.min("report_date").over(period_window),
        F.max("report_date").over(period_window),
        day_count,
    )
    period_stats = latest_stats(stats, days).select(
        "report_date",
        *SHOP_FIGURES,
        day_count.alias("period_days"),
        label.alias("period_label"),
    )
    return period_stats.filter(col("shop_revenue") > 0)


def summarize_data_availability(
    sales: DataFrame, days: DataFrame, as_of: date
) -> DataFrame:
    """Return one row with the sales coverage, the last report date and whether that date is stale."""
    coverage = sales_coverage(sales).withColumn(
        "last_report_date", days.agg(F.max("report_date")).scalar()
    )
    return coverage.withColumn(
        "stale", is_stale(datediff(lit(as_of), "last_report_date"))
    )


# --- Daily job and its five output tables -----------------------------------------------------------------------------


@dataclass(frozen=True)
class DailySources:
    """Input tables for the daily job. Only the run log is required."""

    daily_runs: DataFrame
    shop_orders: DataFrame | None = None
    ad_campaign_rows: DataFrame | None = None
    competitor_listings: DataFrame | None = None
    model_replies: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "DailySources":
        """Read the run log and any optional inputs that exist in ``data_dir``."""
        required, *optional = (source.name for source in fields(cls))
        names = [
            required,
            *(name for name in optional if has_table(spark, data_dir, name)),
        ]
        tables = {
            name: spark.read.schema(table_schema(name)).parquet(
                f"{data_dir}/{name}.parquet"
            )
            for name in names
        }
        return cls(**tables)

    def missing(self) -> list[str]:
        """Return the names of the missing inputs."""
        return [
            source.name for source in fields(self) if getattr(self, source.name) is None
        ]

    def of_day(self, day: date) -> "DailySources":
        """Filter to one report day's latest run and its data, using literal predicates to allow pushdown."""
        day_filter = col("report_date") == day
        run_filter = (
            col("run_id")
            == self.daily_runs.filter(day_filter).agg(F.max("run_id")).first()[0]
        )
        filters = {
            "daily_runs": run_filter,
            "ad_campaign_rows": run_filter,
            "competitor_listings": run_filter,
            "model_replies": day_filter,
        }
        available = filters.keys() - self.missing()
        return replace(
            self,
            **{name: getattr(self, name).filter(filters[name]) for name in available},
        )


def report_invalid_timestamps(orders: DataFrame) -> int:
    """Count and warn of the storefront orders dated beyond the year 9999, as times in milliseconds are."""
    invalid_count = orders.filter(col("order_time") > LAST_EPOCH_SECOND).count()
    if invalid_count:
        log.warning(
            "%d orders have an order_time beyond the year 9999 and count as undated",
            invalid_count,
        )
    return invalid_count


def upsert_daily_stats(stats: DataFrame, warehouse: Warehouse) -> None:
    """Upsert days into ``daily_stats``, skipping those for which a later run is already stored."""
    warehouse["daily_stats"].upsert(stats, newer_by="run_id")


def last_stored_day(warehouse: Warehouse) -> date | None:
    """Return the latest date in ``daily_stats``, or ``None`` if the table is missing or empty."""
    table = warehouse["daily_stats"]
    return table.read().agg(F.max("report_date")).first()[0] if table.exists() else None


def apply_runs(
    runs: DataFrame, orders: DataFrame, warehouse: Warehouse, tz: str = SHOP_TIME_ZONE
) -> None:
    """Upsert each day's stats as of the start of its latest run, excluding orders that arrived later."""
    upsert_daily_stats(
        stats_at_run_start(latest_runs(runs), day_orders_for(runs, orders, tz)),
        warehouse,
    )


def run_daily(
    sources: DailySources,
    warehouse: Warehouse,
    day: date | None = None,
    tz: str = SHOP_TIME_ZONE,
) -> list[str]:
    """Write the stats, campaigns, competitor listings and analyses for one report day, or for all days by default.

    The tables are written independently. A table is left unchanged if its input is missing, except that
    missing orders produce zero shop metrics. Returns the names of the tables written.
    """
    for name in sources.missing():
        log.warning("%s is missing; going on without it", name)
    sources = sources if day is None else sources.of_day(day)
    runs = sources.daily_runs

    def write_stats() -> None:
        orders = (
            empty_table(warehouse.spark, "shop_orders")
            if sources.shop_orders is None
            else sources.shop_orders
        )
        upsert_daily_stats(
            daily_stats(runs, day_orders_for(runs, orders, tz)), warehouse
        )
        report_invalid_timestamps(orders)

    steps = {"daily_stats": write_stats}
    if sources.ad_campaign_rows is not None:
        steps["campaigns"] = partial(
            replace_campaign_days, sources.ad_campaign_rows, runs, warehouse
        )
    if sources.competitor_listings is not None:
        steps["competitor_products"] = partial(
            replace_competitor_days, sources.competitor_listings, runs, warehouse
        )
    if sources.model_replies is not None:
        steps["briefing_analysis"] = partial(
            upsert_briefing_analyses, sources.model_replies, warehouse
        )
        steps["competitor_analysis"] = partial(
            upsert_competitor_analyses, sources.model_replies, warehouse
        )
    return list(run_steps(warehouse.spark, steps))


def backfill_daily_stats(
    orders: DataFrame, warehouse: Warehouse, tz: str = SHOP_TIME_ZONE
) -> int:
    """Backfill missing days in ``daily_stats`` with shop metrics only and a null ``run_id``; return the count."""
    table = warehouse["daily_stats"]
    missing_dates = checkpoint(missing_days(table.read()))
    missing_count = missing_dates.count()
    if missing_count:
        stub_runs = empty_table(warehouse.spark, "daily_runs").unionByName(
            missing_dates, allowMissingColumns=True
        )
        table.upsert(daily_stats(stub_runs, day_orders_for(missing_dates, orders, tz)))
    log.info("%d missed days filled in", missing_count)
    return missing_count


# --- Named queries ----------------------------------------------------------------------------------------------------

AS_OF = date(2025, 7, 2)


def daily_briefing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every report day, populating all five output tables, and return the stats.

    One row per report day, with ad platform metrics and actual shop order totals. Missing metrics are zero.
    """
    warehouse = Warehouse.temporary(spark)
    run_daily(DailySources.read(spark, data_dir), warehouse)
    return (
        warehouse["daily_stats"]
        .read()
        .drop("run_id", "ad_revenue", "has_shop", "created_at")
    )


def daily_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's stats from its first run, then upsert the reruns.

    One row per report day, counting only the orders that had arrived when its latest run started.
    """
    orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    warehouse = Warehouse.temporary(spark)
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    for runs in split_reruns(daily_runs):
        apply_runs(runs, orders, warehouse)
    ad_columns = ("spend", "ad_roas", "ad_purchases", "ad_cpa")
    stats = warehouse["daily_stats"].read()
    return stats.select(
        "report_date", "run_id", *ad_columns, *SHOP_FIGURES, "shop_roas", "created_at"
    )


def daily_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stats for days with a run, then backfill shop metrics for the missing days.

    One row per calendar day from the first run to the last. A ``backfilled`` day has no ad metrics.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    stats = daily_stats(daily_runs, day_orders(shop_orders))
    warehouse = Warehouse.temporary(spark)
    upsert_daily_stats(stats, warehouse)
    backfill_daily_stats(shop_orders, warehouse)
    columns = (
        "has_ads",
        "has_shop",
        "spend",
        "ad_roas",
        "shop_order_count",
        "shop_revenue",
        "shop_roas",
    )
    return (
        warehouse["daily_stats"]
        .read()
        .select("report_date", isnull("run_id").alias("backfilled"), *columns)
    )


def daily_shop_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and average order value for each local day.

    One row per day that has an order with a positive amount, paid or not. Late orders count toward their order date.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    orders = day_orders(shop_orders)
    return totals_per_day(orders)


def attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's actual orders with the purchases attributed by the ad platform.

    One row per report day with orders. A negative ``gap`` means that the platform over-reports purchases.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    stats = daily_stats(daily_runs, day_orders(shop_orders))
    return gaps_per_day(stats)


def late_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the orders that arrived after their day's latest run started, to identify days to rerun.

    One row per report day, with the late order count, late revenue and maximum delay.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    orders = day_orders(shop_orders)
    return late_orders(daily_runs, orders)


def recent_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days with revenue among the latest seven report days.

    One row per day with revenue, labeled with the period all seven cover so that answers do not overstate coverage.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    stats = recent_stats(daily_runs, shop_orders, RECENT_DAYS)
    return days_with_revenue(stats)


def data_availability(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report sales data coverage and the freshness of the daily metrics.

    One row, for a health check. Metrics are ``stale`` if the last report date is at least two days before ``as_of``.
    """
    sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    return summarize_data_availability(sales, runs, as_of)


# --- DuckDB reference queries that the tests compare against ----------------------------------------------------------

DAILY_BRIEFING_RUN = f"""
WITH {STATS}
SELECT report_date, has_ads, spend, ad_roas, ad_purchases, ad_cpa, clicks, impressions, ctr, add_to_cart,
    shop_order_count, shop_revenue, shop_aov, shop_roas
FROM stats"""

DAILY_STATS_UPSERT = f"""
WITH {STATS}
SELECT report_date, run_id, spend, ad_roas, ad_purchases, ad_cpa, shop_order_count, shop_revenue, shop_aov, shop_roas,
    started_at AS created_at
FROM run_stats WHERE run_id IN (SELECT run_id FROM days)"""

DAILY_STATS_BACKFILL = f"""
WITH {RUNS}, {DAY_ORDERS}, calendar AS (
    SELECT report_date, run_id IS NULL AS backfilled, coalesce(has_ads, false) AS has_ads,
        coalesce(spend, 0) AS spend, coalesce(ad_roas, 0) AS ad_roas
    FROM (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS report_date
    FROM days)
    LEFT JOIN days USING (report_date)
)
SELECT report_date, backfilled, has_ads, shop_order_count > 0 AS has_shop, spend, ad_roas,
    shop_order_count, shop_revenue, shop_roas
FROM ({with_shop_metrics("calendar")})"""

DAILY_SHOP_STATS = f"""
WITH {DAY_ORDERS}
SELECT report_date AS order_date, count(*) AS order_count, sum(amount)::BIGINT AS revenue,
    {amount_per_unit("sum(amount)", "count(*)")}::BIGINT AS aov
FROM day_orders GROUP BY report_date"""

ATTRIBUTION_GAP = f"""
WITH {STATS}
SELECT report_date, shop_order_count, ad_purchases, shop_order_count - trunc(ad_purchases)::BIGINT AS gap,
    ['below', 'equal', 'above'][sign(gap) + 2] AS direction
FROM stats WHERE shop_order_count > 0"""

RECONCILED_FEEDS = f"""
WITH {RUNS}, {DAY_ORDERS}, calendar AS (
    SELECT report_date, run_id, coalesce(has_ads, false) AS has_ads, coalesce(spend, 0) AS spend,
        coalesce(ad_roas, 0) AS ad_roas, coalesce(ad_purchases, 0) AS ad_purchases, coalesce(ad_cpa, 0) AS ad_cpa
    FROM days FULL JOIN (SELECT DISTINCT report_date FROM day_orders) USING (report_date)
)
SELECT *, nullif(shop_order_count, 0) - trunc(ad_purchases)::BIGINT AS gap FROM ({with_shop_metrics("calendar")})"""

LATE_ORDER_AUDIT = f"""
WITH {RUNS}, {DAY_ORDERS}
SELECT report_date, run_id, count(amount) AS order_count, coalesce(sum(amount), 0)::BIGINT AS revenue,
    count(*) FILTER (fetched_at > started_at) AS late_orders,
    coalesce(sum(amount) FILTER (fetched_at > started_at), 0)::BIGINT AS late_revenue,
    max((epoch_us(fetched_at) - epoch_us(started_at)) // 3600000000) FILTER (fetched_at > started_at) AS max_delay_hours
FROM days LEFT JOIN day_orders USING (report_date) GROUP BY report_date, run_id"""

RECENT_REVENUE_DAYS = f"""
WITH {STATS}, recent AS (
    SELECT * FROM stats ORDER BY report_date DESC LIMIT 7
), period AS (
    SELECT count(*)::INT AS period_days,
        if(count(*) = 1, max(report_date) || ' 하루',
            format('{{}} ~ {{}} ({{}}일간)', min(report_date), max(report_date), count(*)))
            AS period_label
    FROM recent
)
SELECT report_date, shop_order_count, shop_revenue, shop_aov,
    (SELECT period_days FROM period) AS period_days, (SELECT period_label FROM period) AS period_label
FROM recent WHERE shop_revenue > 0"""

DATA_AVAILABILITY = """
SELECT count(*) > 0 AS has_sales, count(*) AS sales_lines,
    coalesce(list_sort(list(DISTINCT year(order_date)::INT) FILTER (order_date IS NOT NULL)), []) AS sales_years,
    max(order_date) AS last_sale, (SELECT max(report_date) FROM daily_runs) AS last_report_date,
    (SELECT coalesce(max(report_date) <= DATE '2025-07-02' - 2, false) FROM daily_runs) AS stale
FROM stored_sales"""
