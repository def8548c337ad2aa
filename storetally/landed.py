"""Jobs that load landed API responses directly into tables and exports, without a run log or an extract step."""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from storetally.ads import store_campaigns, with_roas_and_cpa
from storetally.columns import SHOP_TIME_ZONE, null_to_zero
from storetally.customers import (
    customer_summary,
    headline_figures,
    drop_internal_columns,
    purchases,
    sort_customers,
)
from storetally.daily import (
    day_orders,
    coalesce_with_stored_stats,
    landed_stats,
    totals_per_crawl,
)
from storetally.ingest import (
    ADS,
    ARRIVAL,
    SHOP,
    decode_and_audit_pages,
    count_records,
    crawl_completeness,
    decode_pages,
    extract_desk_orders,
    landed_orders,
    filter_complete_crawls,
    explode_page_records,
    crawl_row_id,
    quarantined_pages,
    scan_ad_insights,
    scan_shop_orders,
    with_completeness,
)
from storetally.inputs import LINE_FIELDS, claim_days, oms_schema, table_schema
from storetally.orders import (
    EXPORT_FROM,
    EXPORT_TO,
    LINES_EXPORT,
    ORDER_LINES_EXPORT,
    export_order_lines,
    shipping_backlog,
)
from storetally.sales import read_product_sales, refresh_sales
from storetally.scaling import first_per_key
from storetally.shared_sql import (
    CRAWLS,
    INSIGHTS,
    LANDED_LINES,
    LANDED_ORDERS,
    RECORDS,
    STORED_FIELDS,
    build_customer_ctes,
    amount_per_unit,
    parse_date,
    trim,
    round_two_decimals,
)
from storetally.storage import (
    DEFAULT_LEASE,
    RunLog,
    Warehouse,
    cached,
    materialize,
    read_json,
    run_steps,
    create_scratch_dir,
    write_json,
)

log = logging.getLogger(__name__)

# --- Daily job --------------------------------------------------------------------------------------------------------


def latest_ad_records(insights: DataFrame) -> DataFrame:
    """Return the ad records from each day's latest ``complete`` crawl, with ROAS and CPA.

    Each day has at most one row with ``level`` account (the first in the crawl) and one campaign-level row per
    campaign record with positive spend. Falls back to an incomplete crawl only if no complete crawl has that level.
    """
    level = when(col("campaign_name").isNull(), "account").otherwise("campaign")
    records = insights.withColumnRenamed("ad_date", "report_date").withColumn(
        "level", level
    )
    preferred_crawl_id = max_by("crawl_id", struct("complete", "crawl_id"))
    # At most two rows per calendar day, so safe to broadcast.
    crawls = records.groupBy("report_date", "level").agg(
        preferred_crawl_id.alias("crawl_id")
    )
    latest = records.join(
        broadcast(crawls), ["report_date", "level", "crawl_id"], "left_semi"
    )
    account_rows = latest.filter(col("level") == "account")
    accounts = first_per_key(
        account_rows, ["report_date"], struct("page_no", "position")
    )
    return with_roas_and_cpa(
        latest.filter((col("level") == "campaign") & (col("spend") > 0)).unionByName(
            accounts
        )
    )


@dataclass(frozen=True)
class LandedDays:
    """Counts of report days written and crawls rejected as incomplete."""

    days: int
    crawls_rejected: int


def run_landed_days(
    responses: DataFrame,
    warehouse: Warehouse,
    day: date | None = None,
    tz: str = SHOP_TIME_ZONE,
) -> LandedDays:
    """Write ``daily_stats`` and ``campaigns`` for one report day, or for every day covered by complete crawls.

    Incomplete crawls are recorded in ``rejected_daily_crawls`` and otherwise ignored. A day keeps its existing ad
    metrics, campaigns or orders if the responses have none. Order totals are stored per crawl and summed, and an ad
    crawl never overwrites one with a higher ID, so whole crawls can be loaded separately, out of order or repeatedly.
    """
    ad_pages, ad_crawls = decode_and_audit_pages(responses, ADS)
    shop_pages, shop_crawls = decode_and_audit_pages(responses, SHOP)
    rejected_table = warehouse["rejected_daily_crawls"]
    rejected_table.replace(ad_crawls.unionByName(shop_crawls).filter(~col("complete")))

    def filter_by_day(df: DataFrame) -> DataFrame:
        return df.filter(
            isnotnull("report_date") if day is None else col("report_date") == day
        )

    insights = with_completeness(
        scan_ad_insights(ad_pages), ad_crawls, "page_no"
    ).filter(col("complete"))
    insights = materialize(
        filter_by_day(insights.withColumnRenamed("ad_date", "report_date"))
    )
    latest = latest_ad_records(insights)
    orders = explode_page_records(
        filter_complete_crawls(shop_pages, shop_crawls, "page_id")
    ).select("crawl_id", "record.*")
    totals = materialize(
        totals_per_crawl(filter_by_day(day_orders(orders, tz, keep=["crawl_id"])))
    )

    accounts, shop_days, table = (
        warehouse[name]
        for name in ("landed_accounts", "landed_shop_days", "daily_stats")
    )
    accounts.upsert(latest.filter(col("level") == "account"), newer_by="crawl_id")
    shop_days.upsert(totals)
    days = insights.select("report_date").union(totals.select("report_date")).distinct()
    stats = landed_stats(days, accounts.read(), shop_days.read())
    stats = materialize(
        coalesce_with_stored_stats(stats, table.read()) if table.exists() else stats
    )
    table.upsert(stats)

    campaigns = latest.filter(col("level") == "campaign").withColumn(
        "seq", crawl_row_id()
    )
    claimed_days = claim_days(
        insights.filter(isnotnull("campaign_name")),
        "crawl_id",
        warehouse["campaign_crawls"],
    )
    store_campaigns(campaigns, claimed_days, warehouse)

    result = LandedDays(stats.count(), rejected_table.read().count())
    log.info("%s", result)
    return result


# --- Updating and exporting customers ---------------------------------------------------------------------------------

# Export paths, relative to the output directory.
JSON_EXPORT = "customers_data.json"
BAD_PAGES_EXPORT = "bad_pages.json"


@dataclass(frozen=True)
class UpdateResult:
    """Input and output metrics for a customer update."""

    crawls_used: int
    crawls_rejected: int
    orders: int = 0
    customers: int = 0
    total_amount: int = 0


def update_log(warehouse: Warehouse, lease: timedelta = DEFAULT_LEASE) -> RunLog:
    """Return the run log that tracks whether a customer update is running and the outcome of the last one."""
    return RunLog(warehouse.spark, f"{warehouse.path}/customer_updates", lease)


def update_customers(
    responses: DataFrame,
    warehouse: Warehouse,
    tz: str = SHOP_TIME_ZONE,
    lease: timedelta = DEFAULT_LEASE,
) -> UpdateResult:
    """Overwrite ``customer_summary`` from complete shop crawls and record incomplete ones in ``rejected_crawls``.

    An incomplete crawl would understate its customers' totals, so it is rejected entirely. If no crawl is
    complete, the table is left unchanged. Raises ``AlreadyRunning`` if another update is running.
    """
    with update_log(warehouse, lease).exclusive() as outcome, cached(
        decode_pages(responses, SHOP)
    ) as decoded:
        result = _store_complete_crawls(decoded, warehouse, tz)
        outcome.update(asdict(result))
    log.info("%s", result)
    return result


def _store_complete_crawls(
    decoded: DataFrame, warehouse: Warehouse, tz: str
) -> UpdateResult:
    crawls = materialize(crawl_completeness(decoded))
    is_complete = col("complete")
    warehouse["rejected_crawls"].replace(crawls.filter(~is_complete))
    used_count, rejected_count = crawls.agg(
        count_if(is_complete), count_if(~is_complete)
    ).first()
    if not used_count:
        return UpdateResult(used_count, rejected_count)

    accepted_pages = filter_complete_crawls(decoded, crawls, "page_id")
    table = warehouse["customer_summary"]
    table.replace(customer_summary(purchases(scan_shop_orders(accepted_pages), tz)))
    metrics = headline_figures(table.read()).first()
    return UpdateResult(
        used_count,
        rejected_count,
        count_records(accepted_pages),
        metrics.customers,
        metrics.revenue,
    )


def export_customers_json(
    responses: DataFrame, output: str, run_time: datetime, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Export customers from landed shop pages for the dashboard, highest spend first, and return the exported rows.

    Error and malformed pages are listed in a second export, ``bad_pages.json``.
    """
    with cached(decode_pages(responses, SHOP)) as decoded:
        write_json(quarantined_pages(decoded), output, BAD_PAGES_EXPORT)
        customers = sort_customers(
            customer_summary(purchases(scan_shop_orders(decoded), tz))
        )
        export_rows = drop_internal_columns(customers).withColumn(
            "updated_at", lit(f"{run_time:%Y-%m-%d %H:%M}")
        )
        export_dir = write_json(export_rows, output, JSON_EXPORT)
    log.info("customers exported to %s", export_dir)
    return read_json(responses.sparkSession, export_dir, export_rows.schema)


# --- Publishing and verifying dashboard exports -----------------------------------------------------------------------


def publish_exports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    run_time: datetime,
    first: date,
    last: date,
    tz: str = SHOP_TIME_ZONE,
) -> None:
    """Overwrite the customer export and a date range's order-line export in ``output``, as independent steps."""
    responses = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    steps = {
        JSON_EXPORT: lambda: export_customers_json(responses, output, run_time, tz),
        LINES_EXPORT: lambda: export_order_lines(orders, output, first, last),
    }
    run_steps(spark, steps)


def published_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per published export, with the record count, amount and dates read from its ``location``."""

    def summarize(
        name: str, fields: str, amount: Column, first: str, last: str
    ) -> DataFrame:
        return read_json(spark, f"{output}/{name}", f"{fields}, updated_at string").agg(
            lit(name).alias("location"),
            count("*").alias("records"),
            null_to_zero(F.sum(amount)).alias("amount"),
            F.min(first).alias("first_date"),
            F.max(last).alias("last_date"),
            F.min("updated_at").alias("updated_at"),
        )

    customer_fields = "total_amount bigint, first_order date, last_order date"
    line_fields = "qty bigint, price bigint, order_date date"
    return summarize(
        JSON_EXPORT, customer_fields, col("total_amount"), "first_order", "last_order"
    ).union(
        summarize(
            LINES_EXPORT,
            line_fields,
            col("qty") * col("price"),
            "order_date",
            "order_date",
        )
    )


# --- Named queries ----------------------------------------------------------------------------------------------------

EXPORT_TIME = datetime(2025, 7, 2, 9, 0)
# Run time and order date range of the initial publication, which the next one must overwrite.
EARLIER_PUBLICATION = datetime(2025, 7, 1, 9, 0), date(2025, 1, 1), date(2025, 6, 29)


def landed_shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines awaiting shipment directly from the order-management responses, without an extract.

    Returns one row per line from each order's latest crawl, with the recipient and that crawl's ``complete`` flag.
    """
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    return shipping_backlog(extract_desk_orders(api_pages), keep=["complete"])


def landed_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales table directly from the order-management responses, treating each complete crawl as an extract.

    Returns one row per stored line. Each day contains the lines from its latest complete crawl.
    """
    warehouse = Warehouse.temporary(spark)
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    refresh_sales(landed_orders(api_pages, "oms_orders"), warehouse)
    return read_product_sales(warehouse)


def landed_ad_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for the account and for campaigns with spend, from the latest landed responses.

    One row per day and account or campaign. The platform restates metrics, so each day uses its latest complete crawl.
    A day without one falls back to its latest incomplete crawl, with ``complete`` set to false.
    """
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    decoded, crawls = decode_and_audit_pages(api_pages, ADS)
    insights = materialize(
        with_completeness(scan_ad_insights(decoded), crawls, "page_no")
    )
    return latest_ad_records(insights).select(
        "report_date",
        "level",
        *ARRIVAL,
        "campaign_name",
        "spend",
        "roas",
        "purchases",
        "cpa",
        "complete",
    )


def landed_daily_run(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Run the daily job on the complete ad and storefront crawls, and read back its two output tables.

    Returns one row per day with an ad record or an order, including its metrics, campaign count and campaign spend.
    """
    warehouse = Warehouse.temporary(spark)
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    run_landed_days(api_pages, warehouse, day)
    stats = (
        warehouse["daily_stats"]
        .read()
        .drop("run_id", "ad_revenue", "has_shop", "created_at")
    )
    agg_exprs = count("*").alias("campaign_count"), F.sum("spend").alias(
        "campaign_spend"
    )
    campaigns = warehouse["campaigns"].read().groupBy("report_date").agg(*agg_exprs)
    return stats.join(campaigns, "report_date", "left").fillna(0)


def customer_json_export(
    spark: SparkSession, data_dir: str, run_time: datetime = EXPORT_TIME
) -> DataFrame:
    """Export customers from the storefront responses as JSON for the dashboard, and read them back.

    Returns one row per customer, timestamped with ``run_time``. The files are sorted by descending spend.
    """
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    return export_customers_json(
        api_pages, create_scratch_dir(spark, "export"), run_time
    )


def export_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer and order-line exports twice, then summarize the data at their published paths.

    Returns one row per export, reflecting only the second publication because it overwrites the first.
    """
    output = f"{create_scratch_dir(spark, 'export')}/published"
    for publication in (EARLIER_PUBLICATION, (EXPORT_TIME, EXPORT_FROM, EXPORT_TO)):
        publish_exports(spark, data_dir, output, *publication)
    return published_totals(spark, output)


def customer_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the customer table from the complete crawls and report the result in one row.

    Incomplete crawls are rejected entirely. A failed update leaves the table unchanged. Updates never run concurrently.
    """
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    result = update_customers(api_pages, Warehouse.temporary(spark))
    return spark.range(1).select(
        *(
            lit(value).cast("bigint").alias(name)
            for name, value in asdict(result).items()
        )
    )


# --- DuckDB reference queries used by the tests -----------------------------------------------------------------------

LANDED_SHIPPING_BACKLOG = f"""
WITH {RECORDS}, {LANDED_LINES}, {CRAWLS}
SELECT order_no, line_no, order_date, channel, coalesce(record ->> 'ordererName', '') AS orderer,
    coalesce(delivery ->> 'receiverName', '') AS receiver, coalesce(delivery ->> 'receiverCall', '') AS phone,
    coalesce(delivery ->> 'zipcode', '') AS zipcode,
    {trim("concat(delivery ->> 'addr1', ' ', delivery ->> 'addr2')")} AS address,
    crawl_id IN (SELECT crawl_id FROM crawls WHERE feed = 'oms' AND crawls.complete) AS complete,
    product, option_name, qty, price
FROM (SELECT *, record -> '$.orderDeliveryList[0]' AS delivery FROM lines)
WHERE is_current AND status = 'OSS02' AND order_no <> ''"""

LANDED_SALES_REFRESH = f"""
WITH {RECORDS}, {LANDED_LINES}, {CRAWLS}, extracted AS (
    SELECT * REPLACE ({parse_date("order_date")} AS order_date) FROM lines
    WHERE (record ->> 'orderNo') IS NOT NULL
        AND crawl_id IN (SELECT crawl_id FROM crawls WHERE feed = 'oms' AND complete)
)
SELECT {STORED_FIELDS} FROM extracted
QUALIFY status = '' OR order_date IS NULL OR crawl_id = max(crawl_id) OVER (PARTITION BY order_date)"""

LATEST_INSIGHTS = """
ad_crawls AS (
    SELECT crawl_id, count(DISTINCT page_no) FILTER (usable AND page_no > 0) >= max(page_no) AS complete
    FROM responses WHERE feed = 'ads' GROUP BY crawl_id
), latest AS (
    SELECT *, if(campaign_name IS NULL, 'account', 'campaign') AS level
    FROM insights JOIN ad_crawls USING (crawl_id) WHERE ad_date IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY ad_date, campaign_name IS NULL ORDER BY complete DESC, crawl_id DESC) = 1
)"""

LANDED_AD_DAYS = f"""
WITH {RECORDS}, {INSIGHTS}, {LATEST_INSIGHTS}
SELECT ad_date AS report_date, level, crawl_id, page_no, position, campaign_name, spend,
    if(spend = 0, 0, {round_two_decimals("purchase_value / spend")}) AS roas, purchases, {amount_per_unit("spend", "purchases")} AS cpa,
    complete
FROM latest
QUALIFY if(level = 'account', row_number() OVER (PARTITION BY ad_date, level ORDER BY page_no, position) = 1,
    spend > 0)"""

LANDED_DAILY_RUN = f"""
WITH {RECORDS}, {INSIGHTS}, {LATEST_INSIGHTS}, {LANDED_ORDERS}, {CRAWLS}, sides AS (
    SELECT ad_date AS report_date, 1 AS accounts, spend, purchases, purchase_value,
        clicks, impressions, ctr, add_to_cart
    FROM latest WHERE complete AND level = 'account'
    QUALIFY row_number() OVER (PARTITION BY ad_date ORDER BY page_no, position) = 1
    UNION ALL BY NAME
    SELECT ad_date AS report_date, (spend > 0)::INT AS campaign_count, greatest(spend, 0) AS campaign_spend
    FROM latest WHERE complete AND level = 'campaign'
    UNION ALL BY NAME
    SELECT (to_timestamp(order_time) + INTERVAL 9 HOUR)::DATE AS report_date, 1 AS orders,
        payment.payment_amount AS revenue
    FROM landed_orders
    WHERE order_time > 0 AND revenue > 0 AND crawl_id IN (SELECT crawl_id FROM crawls WHERE feed = 'shop' AND complete)
), days AS (SELECT report_date, coalesce(sum(COLUMNS(* EXCLUDE report_date)), 0) FROM sides GROUP BY report_date)
SELECT report_date, accounts > 0 AS has_ads, spend,
    if(spend = 0, 0, {round_two_decimals("purchase_value / spend")}) AS ad_roas, purchases AS ad_purchases,
    {amount_per_unit("spend", "purchases")} AS ad_cpa, clicks::BIGINT AS clicks, impressions::BIGINT AS impressions, ctr,
    add_to_cart, orders::BIGINT AS shop_order_count, revenue::BIGINT AS shop_revenue,
    {amount_per_unit("revenue", "orders")} AS shop_aov, if(spend > 0, {round_two_decimals("revenue / spend")}, 0) AS shop_roas,
    campaign_count::BIGINT AS campaign_count, campaign_spend
FROM days"""

CUSTOMER_JSON_EXPORT = f"""
WITH {RECORDS}, {LANDED_ORDERS}, {build_customer_ctes("landed_orders")}
SELECT * EXCLUDE (cust_key, member_code), '2025-07-02 09:00' AS updated_at FROM customers"""

EXPORT_PUBLICATION = f"""
SELECT 'customers_data.json' AS location, count(*) AS records, coalesce(sum(total_amount), 0)::BIGINT AS amount,
    min(first_order) AS first_date, max(last_order) AS last_date, min(updated_at) AS updated_at
FROM ({CUSTOMER_JSON_EXPORT})
UNION ALL
SELECT 'orders_with_products.json', count(*), coalesce(sum(qty * price), 0)::BIGINT, min(order_date), max(order_date),
    NULL
FROM ({ORDER_LINES_EXPORT})"""

CUSTOMER_UPDATE_RUN = f"""
WITH {RECORDS}, {LANDED_ORDERS}, {CRAWLS}, used AS (
    SELECT * FROM landed_orders WHERE crawl_id IN (SELECT crawl_id FROM crawls WHERE feed = 'shop' AND complete)
), {build_customer_ctes("used")}
SELECT count(*) FILTER (complete) AS crawls_used, count(*) FILTER (NOT complete) AS crawls_rejected,
    (SELECT count(*) FROM used) AS orders, (SELECT count(*) FROM customers) AS customers,
    (SELECT coalesce(sum(total_amount), 0)::BIGINT FROM customers) AS total_amount
FROM crawls WHERE feed = 'shop'"""
