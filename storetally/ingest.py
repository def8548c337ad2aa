"""Load raw API responses into typed tables and quarantine error and malformed responses."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    from_json,
    greatest,
    isnotnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from storetally.ads import insight_metric_columns
from storetally.columns import exact_date, null_to_zero, parse_object
from storetally.competitors import discount_tag, listed_product_columns
from storetally.customers import CONTACTS
from storetally.inputs import (
    AD_CAMPAIGN,
    LINE_FIELDS,
    LISTED_PRODUCT,
    OMS_HEADER,
    OMS_ORDER,
    SHOP_ORDER,
    has_table,
    oms_sections_schema,
    table_schema,
)
from storetally.orders import flatten_order_items
from storetally.scaling import (
    join_lookup,
    latest_per_key,
    materialize_if_large,
    add_row_numbers,
    repartition_if_needed,
    with_column_evaluated_once,
)
from storetally.shared_sql import CRAWLS, INSIGHTS, LANDED_LINES, LANDED_ORDERS, RECORDS
from storetally.storage import (
    StoredTable,
    Warehouse,
    cached,
    materialize,
    create_scratch_dir,
)

log = logging.getLogger(__name__)

# --- Decoding landed API responses ------------------------------------------------------------------------------------
# A crawl is one series of paginated requests. Its responses include rate limits, errors, truncated bodies and retries,
# so each response is classified before records are extracted from the successful ones.

GOOD = "good"
RATE_LIMITED = "rate_limited"
ERROR = "error"
MALFORMED = "malformed"
RATE_LIMIT_CODE = -7
PAGE_KEY = ["crawl_id", "page_no"]


@dataclass(frozen=True)
class Feed:
    """The response format of one API. ``record_fields`` uses this library's snake_case names."""

    name: str
    record_fields: str
    camel_case: bool = False
    records_in_list: bool = True
    success_code: int | None = None
    first_page: int = 1

    def with_fields(self, record_fields: str) -> "Feed":
        """Return a copy with a pruned record schema, so the parser skips the other fields."""
        return replace(self, record_fields=record_fields)

    def on_wire(self, fields: str) -> str:
        """Convert the field names in a DDL string to the API's naming convention."""
        return (
            re.sub(r"_([a-z])", lambda match: match[1].upper(), fields)
            if self.camel_case
            else fields
        )


SHOP = Feed("shop", SHOP_ORDER, success_code=200, first_page=0)
OMS = Feed("oms", OMS_ORDER, camel_case=True)
ADS = Feed("ads", AD_CAMPAIGN, records_in_list=False)
LISTING = Feed("listing", LISTED_PRODUCT, camel_case=True)


def land_pages(pages: DataFrame, folder: str) -> None:
    """Append raw responses to a landing folder as JSON Lines, partitioned by feed.

    Writing a response twice is safe because all readers deduplicate on ``page_id``.
    """
    pages.write.mode("append").partitionBy("feed").json(folder)


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as ``api_pages`` rows."""
    return spark.read.json(folder, table_schema("api_pages"), mode="FAILFAST")


def _parse_envelope(feed: Feed, record_type: str) -> Column:
    data_type = f"array<{record_type}>"
    if feed.records_in_list:
        # "pagenation" is the APIs' own spelling.
        data_type = f"struct<list: {data_type}, pagenation: struct<total_page: bigint>>"
    return parse_object(col("body"), feed.on_wire(f"code: bigint, data: {data_type}"))


def _record_list(feed: Feed, envelope: Column) -> Column:
    return envelope["data"]["list"] if feed.records_in_list else envelope["data"]


def decode_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse each of a feed's responses into a row with its ``outcome``, reported ``total_pages`` and ``records``.

    ``records`` is null unless the response is successful.
    """
    record_type = f"struct<{feed.record_fields}>"
    responses = repartition_if_needed(pages.filter(col("feed") == feed.name), "page_id")
    decoded = with_column_evaluated_once(
        responses, "envelope", _parse_envelope(feed, record_type)
    )
    envelope = col("envelope")

    # A single non-object element makes the typed array null, so fall back to parsing each element separately.
    fallback_records = transform(
        _record_list(feed, _parse_envelope(feed, "string")),
        lambda entry: from_json(entry, feed.on_wire(record_type)),
    )
    succeeded = (
        envelope.isNotNull()
        if feed.success_code is None
        else envelope["code"] == feed.success_code
    )
    records = when(succeeded, coalesce(_record_list(feed, envelope), fallback_records))
    decoded = with_column_evaluated_once(decoded, "records", records)

    outcome = (
        when(envelope.isNull(), MALFORMED)
        .when(envelope["code"] == RATE_LIMIT_CODE, RATE_LIMITED)
        .when(col("records").isNotNull(), GOOD)
        .otherwise(ERROR)
    )
    total_pages = (
        envelope["data"]["pagenation"][feed.on_wire("total_page")]
        if feed.records_in_list
        else lit(None)
    )
    return decoded.select(
        "page_id",
        "feed",
        *PAGE_KEY,
        "fetched_at",
        lit(feed.first_page).alias("first_page"),
        outcome.alias("outcome"),
        envelope["code"].alias("code"),
        coalesce(total_pages, lit(1)).cast("bigint").alias("total_pages"),
        col("records").cast(f"array<{record_type}>"),
    )


def explode_page_records(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each page's latest successful response into one ``record`` per row, with a 1-based ``position``.

    ``extra_cols`` lists additional response columns to include.
    """
    successful = decoded.filter(col("records").isNotNull()).select(
        *PAGE_KEY, "page_id", *extra_cols, "records"
    )
    exploded = latest_per_key(successful, PAGE_KEY, "page_id").select(
        *PAGE_KEY, *extra_cols, posexplode("records")
    )
    return exploded.select(
        *PAGE_KEY,
        *extra_cols,
        (col("pos") + 1).alias("position"),
        col("col").alias("record"),
    )


def crawl_row_id() -> Column:
    """Combine ``page_no`` and ``position`` into a deterministic row ID that does not depend on other responses."""
    return col("page_no").cast("bigint") * 2**31 + col("position")


def numbered_records(decoded: DataFrame) -> DataFrame:
    """Return the :func:`explode_page_records` record fields with ``crawl_id``, ``row_id``, ``fetched_at`` and ``seq``.

    ``row_id`` comes from :func:`crawl_row_id`, and ``seq`` numbers the input records in arrival order.
    Superseded responses are included in the numbering so that ``seq`` stays stable as more responses arrive.
    ``decoded`` is read several times, so materialize it first.
    """
    successful = decoded.filter(isnotnull("records"))
    deduped = successful.dropDuplicates(["page_id"])
    exploded = deduped.select(
        *PAGE_KEY,
        "page_id",
        "fetched_at",
        posexplode("records").alias("position", "record"),
    )
    latest = successful.groupBy(*PAGE_KEY).agg(F.max("page_id").alias("page_id"))
    numbered = add_row_numbers(exploded, ["page_id", "position"], "seq").join(
        latest, "page_id", "left_semi"
    )
    return numbered.select(
        "seq", "crawl_id", crawl_row_id().alias("row_id"), "fetched_at", "record.*"
    )


def count_records(decoded: DataFrame) -> int:
    """Count the rows :func:`explode_page_records` would return, without shuffling the records."""
    sizes = decoded.filter(col("records").isNotNull()).select(
        *PAGE_KEY, "page_id", size("records").alias("size")
    )
    return latest_per_key(sizes, PAGE_KEY, "page_id").agg(F.sum("size")).first()[0] or 0


def quarantined_pages(decoded: DataFrame) -> DataFrame:
    """Return distinct error and malformed responses with a reason. Rate limits are expected, so they are excluded."""
    failed = decoded.filter(col("outcome").isin(ERROR, MALFORMED))
    return failed.select(
        "page_id", "feed", *PAGE_KEY, col("outcome").alias("reason"), "code"
    ).distinct()


# --- Typed rows from the decoded pages of each feed -------------------------------------------------------------------
# Every row keeps its crawl_id, page_no and position, which together define its arrival order.

ARRIVAL = [*PAGE_KEY, "position"]


def _seq() -> Column:
    return struct(*ARRIVAL).alias("seq")


def scan_shop_orders(decoded: DataFrame) -> DataFrame:
    """Extract storefront orders, nested like ``shop_orders`` so that the same transformations apply."""
    return explode_page_records(decoded).select(*ARRIVAL, _seq(), "record.*")


def scan_oms_orders(decoded: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Extract order management system (OMS) orders, nested like ``oms_orders``.

    The API returns the newest orders first, so ``max_pages`` limits each crawl to its most recent orders.
    """
    recent_pages = (
        decoded if max_pages is None else decoded.filter(col("page_no") <= max_pages)
    )
    return explode_page_records(recent_pages).select(*ARRIVAL, _seq(), "record.*")


def scan_ad_insights(decoded: DataFrame) -> DataFrame:
    """Extract ad records with typed metrics; ``campaign_name`` is null for account-level records."""
    record = col("record")
    return explode_page_records(decoded).select(
        *ARRIVAL,
        exact_date(record["date_start"]).alias("ad_date"),
        "record.campaign_name",
        *insight_metric_columns(record),
    )


def scan_catalog(decoded: DataFrame) -> DataFrame:
    """Extract a competitor's products, ranked by their position in the listing."""
    products = explode_page_records(decoded).select(
        *PAGE_KEY, col("position").alias("rank"), *listed_product_columns(col("record"))
    )
    return products.withColumn("discount_tag", discount_tag(col("sale_rate")))


# --- Crawl completeness checks ----------------------------------------------------------------------------------------

CRAWL_KEY = ["feed", "crawl_id"]
OUTCOME_COUNTS = {
    "good": GOOD,
    "rate_limited": RATE_LIMITED,
    "errors": ERROR,
    "malformed": MALFORMED,
}


def crawl_completeness(decoded: DataFrame) -> DataFrame:
    """Return each crawl's response counts by outcome, missing page count and page to resume from.

    The expected page count comes from the first successful response. The ad platform reports none, so its highest
    requested page is used instead. The page range is never enumerated, so a corrupt total cannot inflate the work.
    """
    columns = ("page_id", "page_no", "first_page", "outcome", "total_pages")
    responses = materialize(decoded.select(*CRAWL_KEY, *columns).distinct())
    is_good = col("outcome") == GOOD
    reported_total = min_by("total_pages", when(is_good, col("page_id")))
    crawls = materialize_if_large(
        responses.groupBy(*CRAWL_KEY, "first_page").agg(
            *(
                count_if(col("outcome") == outcome).alias(name)
                for name, outcome in OUTCOME_COUNTS.items()
            ),
            when(col("feed") == ADS.name, F.max("page_no"))
            .otherwise(reported_total)
            .alias("expected_pages"),
        )
    )

    expected = col("expected_pages")
    good_pages = join_lookup(
        responses.filter(is_good),
        crawls.drop("first_page"),
        CRAWL_KEY,
        "page_id",
        frequency="good",
    )
    page_index = col("page_no").cast("bigint") - col("first_page")
    fetched = good_pages.filter((page_index >= 0) & (page_index < expected)).select(
        *CRAWL_KEY, page_index.alias("index")
    )

    missing_count = when(
        expected.isNotNull(), greatest(expected, lit(0)) - null_to_zero("fetched")
    )
    resume_page = when(
        ~missing_count.eqNullSafe(0), col("first_page") + null_to_zero("first_gap")
    )
    return crawls.join(_first_gaps(fetched), CRAWL_KEY, "left").select(
        *CRAWL_KEY,
        *OUTCOME_COUNTS,
        expected,
        missing_count.alias("missing_pages"),
        resume_page.alias("resume_page"),
        missing_count.eqNullSafe(0).alias("complete"),
    )


def filter_complete_crawls(
    rows: DataFrame, crawls: DataFrame, salt_by: str
) -> DataFrame:
    """Filter a single feed's rows to the crawls that :func:`crawl_completeness` marked complete."""
    return join_lookup(
        rows,
        crawls.filter(col("complete")),
        ["crawl_id"],
        salt_by,
        "left_semi",
        frequency="good",
    )


def with_completeness(rows: DataFrame, crawls: DataFrame, salt_by: str) -> DataFrame:
    """Add each crawl's ``complete`` flag to a single feed's rows."""
    crawl_status = crawls.select("crawl_id", "complete", "good")
    return join_lookup(
        rows, crawl_status, ["crawl_id"], salt_by, frequency="good"
    ).select(*rows.columns, "complete")


def _first_gaps(fetched: DataFrame) -> DataFrame:
    """Return each crawl's distinct page count and first missing index, which is either 0 or a fetched index + 1."""
    candidates = fetched.select(
        *CRAWL_KEY, posexplode(array("index", col("index") + 1, lit(0)))
    )
    page_status = candidates.groupBy(*CRAWL_KEY, col("col").alias("index")).agg(
        F.max(col("pos") == 0).alias("present")
    )
    return page_status.groupBy(*CRAWL_KEY).agg(
        count_if("present").alias("fetched"),
        F.min(when(~col("present"), col("index"))).alias("first_gap"),
    )


# --- Writing the output and quarantine tables -------------------------------------------------------------------------

OMS_LINES = OMS.with_fields(f"{OMS_HEADER}, {oms_sections_schema(LINE_FIELDS)}")
# Input tables that can be built from API responses, mapped to their source feeds.
ORDER_FEEDS = {"shop_orders": SHOP, "oms_orders": OMS}


@dataclass(frozen=True)
class Ingest:
    """An ingestion config: the source feed, the target table and the transformation from decoded pages to rows."""

    feed: Feed
    table: str
    rows: Callable[[DataFrame], DataFrame]


def _flat_shop_orders(decoded: DataFrame) -> DataFrame:
    contact_cols = (
        col(f"orderer.{field}").alias(name) for name, field in CONTACTS.items()
    )
    return scan_shop_orders(decoded).select(
        *ARRIVAL, "order_no", "order_time", "payment.*", *contact_cols
    )


def _order_lines(decoded: DataFrame) -> DataFrame:
    return flatten_order_items(scan_oms_orders(decoded), keep=ARRIVAL)


INGESTS = {
    "shop": Ingest(SHOP, "landed_shop_orders", _flat_shop_orders),
    "oms": Ingest(OMS_LINES, "landed_order_lines", _order_lines),
    "ads": Ingest(ADS, "landed_ad_insights", scan_ad_insights),
    "listing": Ingest(LISTING, "landed_listings", scan_catalog),
}


def quarantine_table(warehouse: Warehouse, feed: str) -> StoredTable:
    """Return the table that stores a feed's error and malformed responses."""
    return warehouse[f"quarantined_{feed}_pages"]


def ingest_pages(responses: DataFrame, feed: str, warehouse: Warehouse) -> DataFrame:
    """Rebuild a feed's target table and :func:`quarantine_table` from all its responses; return the target table."""
    config = INGESTS[feed]
    table = warehouse[config.table]
    quarantine = quarantine_table(warehouse, feed)
    with cached(decode_pages(responses, config.feed)) as decoded:
        quarantine.replace(quarantined_pages(decoded))
        table.replace(config.rows(decoded))
    return table.read()


def decode_and_audit_pages(
    responses: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Return a feed's decoded responses and crawl completeness, both materialized for reuse."""
    decoded = materialize(decode_pages(responses, feed))
    return decoded, materialize(crawl_completeness(decoded))


def extract_desk_orders(
    responses: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Extract orders from OMS responses for the order desk transformations to use in place of ``oms_orders``.

    The order desk cannot wait for a crawl to resume, so incomplete crawls are included. Their orders have
    ``complete`` set to false, and a warning is logged that other orders may be missing or stale.
    """
    decoded, crawls = decode_and_audit_pages(responses, OMS)
    if incomplete_count := crawls.filter(~col("complete")).count():
        log.warning(
            "%d order crawls are incomplete, so orders may be missing or out of date",
            incomplete_count,
        )
    orders = scan_oms_orders(decoded, max_pages).filter(col("order_no") != "")
    return with_completeness(orders, crawls, "seq")


def landed_orders(responses: DataFrame, name: str) -> DataFrame:
    """Build the ``shop_orders`` or ``oms_orders`` input table from that feed's complete crawls.

    Each OMS crawl becomes an extract. Loading an incomplete crawl would delete the order lines that it missed.
    """
    decoded, crawls = decode_and_audit_pages(responses, ORDER_FEEDS[name])
    orders = filter_complete_crawls(numbered_records(decoded), crawls, "seq")
    columns = table_schema(name).names
    if name == "shop_orders":
        return orders.select(*columns)
    return (
        orders.filter(isnotnull("order_no"))
        .withColumnRenamed("crawl_id", "extract_id")
        .select(*columns, "row_id")
    )


def stage_orders(responses: DataFrame, data_dir: str) -> dict[str, int]:
    """Write both :func:`landed_orders` tables for downstream jobs and return their row counts.

    Input tables are never overwritten: raises ``FileExistsError`` if either already exists in ``data_dir``.
    """
    spark = responses.sparkSession
    if existing_tables := [
        name for name in ORDER_FEEDS if has_table(spark, data_dir, name)
    ]:
        raise FileExistsError(
            f"{data_dir} already holds {' and '.join(existing_tables)}; choose a new folder"
        )
    for name in ORDER_FEEDS:
        landed_orders(responses, name).write.parquet(f"{data_dir}/{name}.parquet")
    return {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet").count()
        for name in ORDER_FEEDS
    }


# --- Named queries ----------------------------------------------------------------------------------------------------


def shop_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write storefront responses to a landing folder and load them into a typed order table.

    One row per order in each page's latest successful response. Rate limits are skipped and failed pages quarantined.
    """
    landing_dir = create_scratch_dir(spark, "landing")
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    land_pages(api_pages.filter(col("feed") == SHOP.name), landing_dir)
    return ingest_pages(
        read_landed_pages(spark, landing_dir), "shop", Warehouse.temporary(spark)
    )


def oms_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load OMS responses into a table of order lines.

    One row per item in each page's latest successful response. Failed pages are quarantined and never abort the load.
    """
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    lines = ingest_pages(api_pages, "oms", Warehouse.temporary(spark))
    return lines.select(
        *ARRIVAL,
        "line_no",
        "order_no",
        "order_date",
        "status",
        "channel",
        "product",
        "option_name",
        "qty",
        "price",
    )


def ad_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ad platform responses into a table of typed metrics.

    One row per record with its funnel counts. The platform sends numbers as strings; unparseable values default to 0.
    """
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    return ingest_pages(api_pages, "ads", Warehouse.temporary(spark))


def listing_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load competitor listing responses into a table of ranked products.

    One row per listed product, with its price and reviews. Failed pages are quarantined.
    """
    api_pages = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    return ingest_pages(api_pages, "listing", Warehouse.temporary(spark))


def crawl_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit order crawls for missing pages and report the page to resume from.

    One row per storefront or OMS crawl. An incomplete crawl would understate every total.
    """
    responses = spark.read.schema(table_schema("api_pages")).parquet(
        f"{data_dir}/api_pages.parquet"
    )
    shop_pages, oms_pages = (
        decode_pages(responses, feed.with_fields("order_no: string"))
        for feed in (SHOP, OMS)
    )
    return crawl_completeness(shop_pages.unionByName(oms_pages))


# --- DuckDB reference queries used by the tests -----------------------------------------------------------------------

SHOP_PAGES_INGEST = f"""
WITH {RECORDS}, {LANDED_ORDERS}
SELECT crawl_id, page_no, position, order_no, order_time, payment.payment_time, payment.payment_amount,
    orderer.name, orderer.call AS phone, orderer.email, orderer.member_code
FROM landed_orders"""

OMS_PAGES_INGEST = f"""
WITH {RECORDS}, {LANDED_LINES}
SELECT crawl_id, page_no, position, line_no, order_no, order_date, status, channel, product, option_name, qty, price
FROM lines"""

AD_PAGES_INGEST = f"WITH {RECORDS}, {INSIGHTS} SELECT * FROM insights"

LISTING_PAGES_INGEST = f"""
WITH {RECORDS}
SELECT crawl_id, page_no, position AS rank, coalesce(record ->> 'goodsName', '') AS name,
    coalesce(nullif((record ->> 'normalPrice')::BIGINT, 0), (record ->> 'price')::BIGINT, 0) AS price,
    coalesce((record ->> 'saleRate')::BIGINT, 0) AS sale_rate,
    coalesce((record ->> 'reviewCount')::BIGINT, 0) AS review_count,
    coalesce((record ->> 'reviewScore')::DOUBLE, 0) AS review_score,
    if(sale_rate = 0, '', '-' || sale_rate || '%') AS discount_tag
FROM records WHERE feed = 'listing'"""

CRAWL_COMPLETENESS_AUDIT = f"WITH {RECORDS}, {CRAWLS} SELECT * FROM crawls"
