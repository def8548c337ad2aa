"""Schemas and helpers for the raw input tables (``<name>.parquet`` files or folders) and the daily run log."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from storetally.columns import local_date
from storetally.scaling import join_lookup, latest_per_key
from storetally.storage import Folder, KeyedTable

# --- Input table schemas ----------------------------------------------------------------------------------------------
# DataFrames are unordered, so seq and the *_id columns record the arrival order.

SHOP_ORDER = """
    order_no: string, order_time: bigint,
    payment: struct<payment_time: bigint, payment_amount: bigint>,
    orderer: struct<name: string, call: string, email: string, member_code: string>
"""

OMS_HEADER = """
    order_no: string, order_date: string, orderer_name: string, orderer_call: string,
    receiver_name: string, receiver_phone: string, receiver_address: string,
    sale_channel_name: string, section_status_cd: string, payment_price: bigint
"""

OMS_ITEM_TYPES = {
    "order_section_item_no": "string",
    "prod_name": "string",
    "qty": "bigint",
    "item_price": "bigint",
    "base_item_price": "bigint",
    "image_url": "string",
    "option_info": "array<struct<key: string, value: string>>",
}
# The item fields needed to build an order line.
LINE_FIELDS = ("prod_name", "qty", "item_price", "option_info")

OMS_DETAILS = """
    order_delivery_list: array<struct<
        receiver_name: string, receiver_call: string, zipcode: string, addr1: string, addr2: string, memo: string
    >>,
    payment_info: struct<
        total_price: bigint, total_delivery_price: bigint, total_discount_price: bigint,
        payment_list: array<struct<data: array<struct<easy: struct<body_data: struct<payment_method: string>>>>>>
    >,
    order_memos: array<struct<memo: string, name: string, wtime: string, is_done: string, is_del: string>>
"""


def oms_sections_schema(item_fields: Iterable[str]) -> str:
    """Return the DDL for an order's sections, with the given fields in each item."""
    item_ddl = ", ".join(f"{name}: {OMS_ITEM_TYPES[name]}" for name in item_fields)
    return f"order_section_list: array<struct<order_section_item_list: array<struct<{item_ddl}>>>>"


OMS_ORDER = f"{OMS_HEADER}, {oms_sections_schema(OMS_ITEM_TYPES)}, {OMS_DETAILS}"

AD_FIGURES = """
    spend: string, impressions: string, reach: string, clicks: string, ctr: string, cpc: string,
    actions: array<struct<action_type: string, value: string>>,
    action_values: array<struct<action_type: string, value: string>>
"""

AD_CAMPAIGN = f"date_start: string, campaign_name: string, {AD_FIGURES}"

LISTED_PRODUCT = """
    goods_name: string, normal_price: bigint, price: bigint, sale_rate: bigint,
    review_count: bigint, review_score: double
"""

TABLE_FIELDS = {
    "shop_orders": f"seq: bigint, fetched_at: timestamp_ltz, {SHOP_ORDER}",
    "oms_orders": f"seq: bigint, extract_id: bigint, {OMS_ORDER}",
    "stored_sales": """
        order_no: string, order_date: date, product: string, option_name: string,
        qty: bigint, price: bigint, status: string
    """,
    "export_rows": "file_id: bigint, row_no: bigint, file_name: string, cells: array<string>",
    "export_workbooks": "file_id: bigint, file_name: string, workbook: binary",
    "api_pages": """
        page_id: bigint, feed: string, crawl_id: bigint, page_no: int, fetched_at: timestamp_ltz, body: string
    """,
    "daily_runs": f"""
        run_id: bigint, report_date: date, started_at: timestamp_ltz,
        ad_account: array<struct<date_start: string, {AD_FIGURES}>>
    """,
    "ad_campaign_rows": f"seq: bigint, run_id: bigint, {AD_CAMPAIGN}",
    "competitor_listings": f"run_id: bigint, brand: string, sort_code: string, goods: array<struct<{LISTED_PRODUCT}>>",
    "model_replies": "reply_id: bigint, report_date: date, kind: string, brand: string, reply: string",
    "chat_messages": "message_id: bigint, received_at: timestamp_ltz, payload: string",
    "allowed_users": "user_id: string",
}


def table_schema(name: str) -> StructType:
    """Return the schema of an input table. Requires an active SparkSession."""
    return StructType.fromDDL(f"struct<{TABLE_FIELDS[name]}>")


def oms_schema(item_fields: Iterable[str]) -> StructType:
    """Return the ``oms_orders`` schema with items pruned to ``item_fields``, plus the optional ``row_id`` column."""
    fields = TABLE_FIELDS["oms_orders"].replace(
        oms_sections_schema(OMS_ITEM_TYPES), oms_sections_schema(item_fields)
    )
    return StructType.fromDDL(f"struct<{fields}, row_id: bigint>")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check whether an input table exists in ``data_dir``."""
    return Folder(spark, f"{data_dir}/{name}.parquet").exists()


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with an input table's schema."""
    return (
        spark.range(1)
        .select(lit(None).cast(table_schema(name)).alias("row"))
        .limit(0)
        .select("row.*")
    )


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def split_into_deliveries(orders: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split orders into at most ``max_batches`` contiguous ``extract_id`` ranges, allowing predicate pushdown."""
    min_id, max_id = orders.agg(F.min("extract_id"), F.max("extract_id")).first()
    if min_id is None:
        return [orders]
    ids_per_batch = (max_id - min_id) // max_batches + 1
    bounds = (
        (start, min(start + ids_per_batch - 1, max_id))
        for start in range(min_id, max_id + 1, ids_per_batch)
    )
    return [
        orders.filter(col("extract_id").between(start, end)) for start, end in bounds
    ]


# --- Daily run log. When a report date is rerun, the highest run_id takes precedence ----------------------------------


def filter_report_day(df: DataFrame, day: date | None = None) -> DataFrame:
    """Filter to the given report date, defaulting to the latest one in the data."""
    return df.filter(
        col("report_date")
        == (df.agg(F.max("report_date")).scalar() if day is None else lit(day))
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each report date."""
    return latest_per_key(runs, ["report_date"], "run_id")


def split_reruns(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into the first run of each report date and the reruns."""
    flagged = runs.withColumn(
        "is_first",
        col("run_id") == F.min("run_id").over(Window.partitionBy("report_date")),
    )
    return flagged.filter(col("is_first")).drop("is_first"), flagged.filter(
        ~col("is_first")
    ).drop("is_first")


def claim_days(
    fetches: DataFrame, version_col: str, log_table: KeyedTable
) -> DataFrame:
    """Upsert each report date's highest run or crawl ID into the log; return the dates with no higher ID logged."""
    latest = fetches.groupBy("report_date").agg(F.max(version_col).alias(version_col))
    log_table.upsert(latest, newer_by=version_col)
    return latest.join(log_table.read(), ["report_date", version_col], "left_semi")


def filter_to_latest_runs(df: DataFrame, runs: DataFrame, salt_by: str) -> DataFrame:
    """Filter to rows from the latest run of each report date and add ``report_date``."""
    latest_run_ids = runs.groupBy("report_date").agg(F.max("run_id").alias("run_id"))
    return join_lookup(df, latest_run_ids, ["run_id"], salt_by)


def with_current_run(
    events: DataFrame, runs: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add the ``run_id`` with the most recent data as of each event's timestamp, or null before the first run.

    Rerunning an older report date does not supersede a newer one. The run log, which grows with time rather than data
    volume, is converted to contiguous validity intervals. Each event is compared only with those overlapping its date.
    """

    def utc_date(ts: Column | str) -> Column:
        return local_date(ts, "UTC")

    run_window = Window.orderBy("started_at")
    current_run_id = F.max(struct("report_date", "run_id")).over(run_window)["run_id"]
    intervals = (
        runs.withColumn("newest", current_run_id)
        .filter(col("newest") == col("run_id"))
        .select(
            "run_id",
            col("started_at").alias("_from"),
            lead("started_at").over(run_window).alias("_until"),
        )
    )
    interval_days = intervals.withColumn(
        "_term_day",
        explode(sequence(utc_date("_from"), utc_date(coalesce("_until", "_from")))),
    )

    # The last interval is open-ended, so later events use its start date as their join key.
    keyed_events = events.withColumn(
        "_day",
        least(
            utc_date(timestamp_col), intervals.agg(utc_date(F.max("_from"))).scalar()
        ),
    )
    ts = col(timestamp_col)
    valid_to = col("_until")
    join_cond = (
        (col("_day") == col("_term_day"))
        & (col("_from") <= ts)
        & (valid_to.isNull() | (ts < valid_to))
    )
    return keyed_events.join(interval_days, join_cond, "left").select(
        *events.columns, "run_id"
    )
