"""Order processing jobs: order lines, the shipping backlog and picking list, staff memos and payments."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    flatten,
    get,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from storetally.columns import (
    iso_day,
    iso_minute,
    format_and_join,
    leading_date,
    null_to_blank,
    null_to_empty_array,
    null_to_zero,
    strip,
    translate_code,
    within_date_range,
)
from storetally.inputs import LINE_FIELDS, oms_schema, table_schema
from storetally.scaling import top_n_rows
from storetally.shared_sql import CURRENT_ORDERS, options, parse_date, trim
from storetally.storage import (
    Warehouse,
    checkpoint,
    read_json,
    create_scratch_dir,
    write_csv,
    write_json,
)

log = logging.getLogger(__name__)

# --- Column helpers for nested order management system (OMS) orders ---------------------------------------------------

AWAITING_SHIPMENT = "OSS02"
# The status tabs that staff use: preparing, awaiting shipment, in transit, delivered and returned.
STATUS_TABS = ("OSS01", "OSS02", "OSS03", "OSS04", "OSS08")

# Status codes and their display labels.
STATUS_LABELS = {
    "OSS01": "상품준비중",
    "OSS02": "배송대기",
    "OSS03": "배송중",
    "OSS04": "배송완료",
    "OSS05": "구매확정",
    "OSS06": "취소",
    "OSS07": "교환",
    "OSS08": "반품",
    "OSS09": "환불",
    "SHIPPED": "배송중",
    "PARTIAL_SHIPPED": "부분배송",
    "PARTIAL_CANCEL": "부분취소",
    "PARTIAL_EXCHANGE": "부분교환",
    "PARTIAL_CANCEL_RETURN": "부분취소반품",
    "PARTIAL_RETURN": "부분반품",
}


def status_label(code: Column, labels: Mapping[str, str] = STATUS_LABELS) -> Column:
    """Map a status code to its label. Unknown codes pass through and null becomes ``''``."""
    return coalesce(translate_code(code, labels), code, lit(""))


def order_items(sections: Column) -> Column:
    """Flatten all sections' items in order, never returning null. Drop null sections, which make ``flatten`` null."""
    return null_to_empty_array(
        flatten(array_compact(sections["order_section_item_list"]))
    )


def item_qty(item: Column) -> Column:
    """Return an item's quantity, defaulting to 1 if null."""
    return coalesce(item["qty"], lit(1))


def total_qty(items: Column) -> Column:
    """Sum the quantities in an array of items."""
    return aggregate(
        items, lit(0).cast("bigint"), lambda total, item: total + item_qty(item)
    )


def format_options(options: Column, within: str = ":", between: str = ", ") -> Column:
    """Format an item's options as ``key:value, key:value``, preserving their order."""
    return format_and_join(
        options,
        lambda option: concat_ws(
            within, null_to_blank(option["key"]), null_to_blank(option["value"])
        ),
        between,
    )


def item_fields(item: Column, *separators: str) -> list[Column]:
    """Extract ``product``, ``option_name``, ``qty`` and ``price``; separators are passed to :func:`format_options`."""
    return [
        null_to_blank(item["prod_name"]).alias("product"),
        format_options(item["option_info"], *separators).alias("option_name"),
        item_qty(item).alias("qty"),
        null_to_zero(item["item_price"]).alias("price"),
    ]


def first_delivery(deliveries: Column) -> dict[str, Column]:
    """Extract the recipient fields of an order's first delivery, all ``''`` if it has none."""
    delivery = get(deliveries, 0)
    return {
        "receiver": null_to_blank(delivery["receiver_name"]),
        "receiver_call": null_to_blank(delivery["receiver_call"]),
        "zipcode": null_to_blank(delivery["zipcode"]),
        "address": strip(concat_ws(" ", delivery["addr1"], delivery["addr2"])),
        "delivery_memo": null_to_blank(delivery["memo"]),
    }


def payment_method(payments: Column) -> Column:
    """Return the first non-empty method of the last payment that has one, or ``''``."""

    def get_first_method(payment: Column) -> Column:
        methods = transform(
            payment["data"], lambda entry: entry["easy"]["body_data"]["payment_method"]
        )
        return get(F.filter(methods, lambda method: method != ""), 0)

    return aggregate(
        null_to_empty_array(payments),
        lit(""),
        lambda acc, payment: coalesce(get_first_method(payment), acc),
    )


def active_memos(memos: Column) -> Column:
    """Filter out soft-deleted staff memos. The result is never null."""
    return F.filter(
        null_to_empty_array(memos), lambda memo: ~memo["is_del"].eqNullSafe("Y")
    )


# --- Product families -------------------------------------------------------------------------------------------------

UNNAMED_FAMILY = "기타"
FAMILY_LENGTH = 20


def product_family(product: Column | str) -> Column:
    """Return the truncated product name prefix before any ``[``, used to group variants in the backlog."""
    family = substring(strip(substring_index(product, "[", 1)), 1, FAMILY_LENGTH)
    return when(null_to_blank(product) == "", UNNAMED_FAMILY).otherwise(family)


# --- Current orders and their lines -----------------------------------------------------------------------------------
# An order is extracted repeatedly as its status changes; the row with the highest seq is its current version.

# Order-level fields repeated on each line, as output column -> source column.
LINE_HEADER = {
    "orderer": "orderer_name",
    "receiver": "receiver_name",
    "phone": "receiver_phone",
    "address": "receiver_address",
    "channel": "sale_channel_name",
    "status": "section_status_cd",
}
AMOUNTS = {
    "paid": "payment_price",
    "goods": "payment_info.total_price",
    "delivery_fee": "payment_info.total_delivery_price",
    "discount": "payment_info.total_discount_price",
}


def current_orders(
    orders: DataFrame, columns: Sequence[Column | str], where: Column | None = None
) -> DataFrame:
    """Return ``order_no`` and the given columns from each order's latest row, if that row matches ``where``.

    The filter cannot run before deduplication, since a newer non-matching row must still supersede an
    older matching one. Non-matching rows need no payload, so only their ``order_no`` and ``seq`` are shuffled.
    """
    payload = struct(*columns) if where is None else when(where, struct(*columns))
    versions = orders.select("order_no", "seq", payload.alias("values"))
    latest = versions.groupBy("order_no").agg(max_by("values", "seq").alias("values"))
    return latest.filter(col("values").isNotNull()).select("order_no", "values.*")


def _header_columns(*names: str) -> list[Column]:
    return [null_to_blank(LINE_HEADER[name]).alias(name) for name in names]


def _amount_columns(*names: str) -> list[Column]:
    return [null_to_zero(AMOUNTS[name]).alias(name) for name in names]


def _order_day() -> Column:
    return iso_day("order_date").alias("order_date")


def _items() -> Column:
    return order_items(col("order_section_list")).alias("items")


def _explode_items(orders: DataFrame, *fields: Column) -> DataFrame:
    """Explode ``items`` into numbered lines with the given ``item`` fields, defaulting to :func:`item_fields`."""
    header = [name for name in orders.columns if name != "items"]
    exploded = orders.select(*header, posexplode("items").alias("at", "item"))
    return exploded.select(
        *header, (col("at") + 1).alias("line_no"), *(fields or item_fields(col("item")))
    )


def _is_awaiting_shipment() -> Column:
    return col("section_status_cd") == AWAITING_SHIPMENT


def matches_order_filter(
    tabs: Sequence[str] | None = None,
    first: date | None = None,
    last: date | None = None,
) -> Column:
    """Build a predicate on status tabs and order date range. Each argument is optional."""
    in_range = within_date_range(leading_date("order_date"), first, last)
    return in_range if tabs is None else in_range & col("section_status_cd").isin(*tabs)


def flatten_order_items(
    orders: DataFrame, keep: Sequence[str] = (), status: str | None = None
) -> DataFrame:
    """Explode every order row into one line per item, numbered across sections; ``status`` overrides its status."""
    header = [
        *keep,
        null_to_blank("order_no").alias("order_no"),
        _order_day(),
        *_header_columns(*LINE_HEADER),
    ]
    lines = _explode_items(orders.select(*header, _items()))
    return lines.withColumn("status", lit(status)) if status else lines


def order_lines(
    orders: DataFrame,
    tabs: Sequence[str] | None = None,
    first: date | None = None,
    last: date | None = None,
    header: Sequence[str] = tuple(LINE_HEADER),
) -> DataFrame:
    """Return current order lines with the ``header`` fields, optionally filtered by status tab and date range."""
    columns = [_order_day(), *_header_columns(*header), _items()]
    return _explode_items(
        current_orders(orders, columns, matches_order_filter(tabs, first, last))
    )


def shipping_backlog(
    orders: DataFrame,
    first: date | None = None,
    last: date | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the lines awaiting shipment, with the recipient of the order's first delivery and the ``keep`` columns."""
    delivery = first_delivery(col("order_delivery_list"))
    recipient_columns = [
        delivery["receiver"].alias("receiver"),
        delivery["receiver_call"].alias("phone"),
        delivery["zipcode"].alias("zipcode"),
        delivery["address"].alias("address"),
    ]
    columns = [
        _order_day(),
        *_header_columns("channel", "orderer"),
        *recipient_columns,
        *keep,
        _items(),
    ]
    lines = _explode_items(
        current_orders(
            orders, columns, matches_order_filter([AWAITING_SHIPMENT], first, last)
        )
    )
    return lines.select(
        "order_no",
        "line_no",
        *(name for name in lines.columns[1:] if name != "line_no"),
    )


def product_lines(orders: DataFrame, where: Column | None = None) -> DataFrame:
    """Return the product and quantity of each current order line, optionally filtering orders by ``where``."""
    item = col("item")
    current = current_orders(orders, [_order_day(), _items()], where)
    return _explode_items(
        current,
        null_to_blank(item["prod_name"]).alias("product"),
        item_qty(item).alias("qty"),
    )


def backlog_lines(orders: DataFrame) -> DataFrame:
    """Return the :func:`product_lines` of orders awaiting shipment."""
    return product_lines(orders, _is_awaiting_shipment())


def line_counts() -> list[Column]:
    """Return aggregates that count distinct orders and lines. Each order has exactly one row with ``line_no`` 1."""
    return [
        count_if(col("line_no") == 1).alias("total_orders"),
        count("*").alias("total_lines"),
    ]


def backlog_counts(lines: DataFrame) -> DataFrame:
    """Return a single row with the backlog's distinct order count and line count."""
    return lines.agg(*line_counts())


def summarize_family_backlogs(lines: DataFrame) -> DataFrame:
    """Aggregate backlog quantity, line count, order count and oldest order date per product family."""
    return lines.groupBy(product_family("product").alias("family")).agg(
        F.sum("qty").alias("waiting_qty"),
        count("*").alias("line_count"),
        count_distinct("order_no").alias("order_count"),
        F.min(leading_date("order_date")).alias("oldest_order"),
    )


def top_backlog_families(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top families by backlog quantity, with the overall order and line counts on each row."""
    families = summarize_family_backlogs(lines).select("family", "waiting_qty")
    top_families = top_n_rows(families, [desc("waiting_qty"), "family"], limit)
    totals = backlog_counts(lines).select(struct("*")).scalar()
    return top_families.withColumn("totals", totals).select(
        *top_families.columns, "totals.*"
    )


def order_states(orders: DataFrame) -> DataFrame:
    """Return each order's line count, quantity and whether it is ``waiting`` for shipment, in batch or streaming."""
    items = _items()
    return current_orders(
        orders,
        [
            "seq",
            _order_day(),
            *_header_columns("channel"),
            size(items).cast("bigint").alias("line_count"),
            total_qty(items).alias("waiting_qty"),
            _is_awaiting_shipment().eqNullSafe(True).alias("waiting"),
        ],
    )


def orders_to_ship(orders: DataFrame) -> DataFrame:
    """Return one row per order awaiting shipment, with its line count and quantity."""
    return order_states(orders).filter(col("waiting")).drop("waiting")


def memo_order_details(orders: DataFrame) -> DataFrame:
    """Return every order that has an active staff memo, with its amounts, recipient, items and memos."""
    memos = active_memos(col("order_memos"))

    def build_item_struct(item: Column) -> Column:
        return struct(
            *item_fields(item, ": ", " / "),
            null_to_zero(item["base_item_price"]).alias("base_price"),
            null_to_blank(item["image_url"]).alias("image_url"),
            null_to_blank(item["order_section_item_no"]).alias("item_no"),
        )

    def build_memo_struct(memo: Column) -> Column:
        return struct(
            null_to_blank(memo["memo"]).alias("memo"),
            null_to_blank(memo["name"]).alias("author"),
            iso_minute(memo["wtime"]).alias("written_at"),
            coalesce(memo["is_done"], lit("N")).alias("is_done"),
        )

    columns = [
        iso_minute("order_date").alias("ordered_at"),
        *_header_columns("orderer"),
        null_to_blank("orderer_call").alias("orderer_call"),
        status_label(col("section_status_cd")).alias("status_label"),
        *_header_columns("channel"),
        *_amount_columns(*AMOUNTS),
        payment_method(col("payment_info.payment_list")).alias("pay_method"),
        *(
            value.alias(name)
            for name, value in first_delivery(col("order_delivery_list")).items()
        ),
        transform(_items(), build_item_struct).alias("items"),
        transform(memos, build_memo_struct).alias("memos"),
    ]
    return current_orders(orders, columns, size(memos) > 0)


def status_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order count, line count, quantity and paid amount per status label."""
    items = _items()
    columns = [
        "section_status_cd",
        size(items).alias("lines"),
        total_qty(items).alias("qty"),
        *_amount_columns("paid"),
    ]
    return (
        current_orders(orders, columns)
        .groupBy(status_label(col("section_status_cd")).alias("status_label"))
        .agg(
            count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            F.sum("qty").alias("total_qty"),
            F.sum("paid").alias("paid_amount"),
        )
    )


def totals_by_payment(orders: DataFrame) -> DataFrame:
    """Aggregate order count and amounts per sales channel and payment method."""
    method = payment_method(col("payment_info.payment_list")).alias("pay_method")
    return (
        current_orders(
            orders, [*_header_columns("channel"), method, *_amount_columns(*AMOUNTS)]
        )
        .groupBy("channel", "pay_method")
        .agg(
            count("*").alias("order_count"),
            *(F.sum(name).alias(name) for name in AMOUNTS),
        )
    )


def get_latest_orders(orders: DataFrame, limit: int = 1_000) -> DataFrame:
    """Return the most recently placed orders, newest first."""
    columns = [
        *_header_columns("status", "channel", "orderer"),
        *_amount_columns("paid"),
        size(_items()).alias("line_count"),
    ]
    current = current_orders(
        orders, [null_to_blank("order_date").alias("ordered_at"), *columns]
    )
    most_recent = top_n_rows(current, [desc("ordered_at"), desc("order_no")], limit)
    return most_recent.withColumn("ordered_at", iso_minute("ordered_at"))


def reconcile_orders(shop_orders: DataFrame, oms_orders: DataFrame) -> DataFrame:
    """Compare the latest amount for each order number between the storefront and the OMS.

    Aggregating the union of both sources deduplicates and matches them in a single shuffle.
    """
    shop = shop_orders.select(
        "order_no",
        col("seq").alias("shop"),
        null_to_zero("payment.payment_amount").alias("amount"),
    )
    oms = oms_orders.select(
        "order_no",
        col("seq").alias("oms"),
        null_to_zero("payment_price").alias("amount"),
        "section_status_cd",
    )
    comparison = (
        shop.unionByName(oms, allowMissingColumns=True)
        .filter(col("order_no") != "")
        .groupBy("order_no")
        .agg(
            max_by("amount", "shop").alias("shop_amount"),
            max_by("amount", "oms").alias("oms_amount"),
            max_by("section_status_cd", "oms").alias("oms_status"),
            count("shop").alias("shop_rows"),
            count("oms").alias("oms_rows"),
        )
    )
    outcome = (
        when(col("oms_rows") == 0, "shop_only")
        .when(col("shop_rows") == 0, "oms_only")
        .when(col("shop_amount") == col("oms_amount"), "match")
        .otherwise("amount_differs")
    )
    return comparison.select(
        "order_no", outcome.alias("outcome"), *comparison.columns[1:]
    )


# --- Exports and backlog metrics for order processing and fulfillment -------------------------------------------------

# Export paths, relative to the output directory.
LINES_EXPORT = "orders_with_products.json"
PICKING_LIST_EXPORT = "picking_list.csv"

EXPORTED_LINE = [
    "order_no",
    "line_no",
    "order_date",
    "orderer",
    "receiver",
    "phone",
    "address",
    "channel",
    "product",
    "option_name",
    "qty",
    "price",
    "status",
]


@dataclass(frozen=True)
class LineExport:
    """Result of an order line export: output directory, order and line counts, and the exported rows."""

    folder: str
    orders: int
    lines: int
    rows: DataFrame


def _build_export_result(
    folder: str, written: Observation, rows: DataFrame
) -> LineExport:
    """Build and log the export result. Counts are observed during the write to avoid re-reading the files."""
    export = LineExport(
        folder, written.get["total_orders"], written.get["total_lines"], rows
    )
    log.info("%d lines of %d orders written to %s", export.lines, export.orders, folder)
    return export


def export_order_lines(
    orders: DataFrame, output: str, first: date, last: date, tab: str | None = None
) -> LineExport:
    """Export the lines of orders placed in a date range as JSON, optionally filtered to one status tab."""
    lines = order_lines(orders, [tab] if tab else None, first, last)
    rows = lines.withColumn("order_date", col("order_date").cast("date")).select(
        *EXPORTED_LINE
    )
    observation = Observation()
    folder = write_json(rows.observe(observation, *line_counts()), output, LINES_EXPORT)
    return _build_export_result(
        folder, observation, read_json(orders.sparkSession, folder, rows.schema)
    )


def export_picking_list(
    orders: DataFrame, output: str, first: date | None = None, last: date | None = None
) -> LineExport:
    """Export the lines awaiting shipment as CSV, sorted by order and line number."""
    lines = checkpoint(
        shipping_backlog(orders, first, last).orderBy("order_no", "line_no")
    )
    observation = Observation()
    observed_lines = lines.observe(observation, *line_counts()).drop("line_no")
    return _build_export_result(
        write_csv(observed_lines, output, PICKING_LIST_EXPORT), observation, lines
    )


def refresh_backlog(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite and return ``backlog_families``, the table the chat bot uses to answer shipping questions."""
    table = warehouse["backlog_families"]
    table.replace(top_backlog_families(backlog_lines(orders)))
    return table.read()


# --- Named queries ----------------------------------------------------------------------------------------------------

EXPORT_FROM = date(2025, 2, 1)
EXPORT_TO = date(2025, 6, 30)


def order_lines_export(
    spark: SparkSession,
    data_dir: str,
    first: date = EXPORT_FROM,
    last: date = EXPORT_TO,
    tab: str | None = None,
) -> DataFrame:
    """Export the order lines in a date range as JSON and read them back.

    One row per item of each order's latest version, for consumers that cannot read nested orders.
    """
    orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return export_order_lines(
        orders, create_scratch_dir(spark, "export"), first, last, tab
    ).rows


def shipping_picking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the picking list: every line awaiting shipment with its recipient.

    One row per line. The CSV files are sorted by order so that each order's items can be packed together.
    """
    oms_orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return export_picking_list(oms_orders, create_scratch_dir(spark, "export")).rows


def order_memo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the full details of orders with an active staff memo.

    One row per order, with its items and memos as arrays, so staff can act on a memo without further lookups.
    """
    oms_orders = spark.read.schema(table_schema("oms_orders")).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return memo_order_details(oms_orders)


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, lines, quantity and paid amount by status label.

    One row per label. Each order is counted once, under its latest status; unknown codes are used as labels.
    """
    oms_orders = spark.read.schema(oms_schema(["qty"])).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return status_summary(oms_orders)


def order_lines_by_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current order lines with their status tab.

    One row per line of the orders that are being prepared, awaiting shipment, in transit, delivered or returned.
    """
    oms_orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    lines = order_lines(oms_orders, STATUS_TABS, header=("status", "channel"))
    return lines.select(
        col("status").alias("tab"),
        "order_no",
        "line_no",
        "order_date",
        "channel",
        "product",
        "option_name",
        "qty",
        "price",
    )


def waiting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders awaiting shipment with their line counts and quantities.

    One row per order. The ``shipping_backlog`` stream maintains the same result incrementally.
    """
    oms_orders = spark.read.schema(oms_schema(["qty"])).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return orders_to_ship(oms_orders)


def backlog_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity awaiting shipment per product family.

    One row per family (product name prefix). The oldest order date shows which family has waited longest.
    """
    oms_orders = spark.read.schema(oms_schema(["prod_name", "qty"])).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    backlog = backlog_lines(oms_orders)
    return summarize_family_backlogs(backlog)


def backlog_top_families(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """List the top product families by backlog quantity, with overall backlog counts.

    One row per rank. The chat bot uses this result to answer shipping questions.
    """
    oms_orders = spark.read.schema(oms_schema(["prod_name", "qty"])).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    backlog = backlog_lines(oms_orders)
    return top_backlog_families(backlog, limit)


def recent_orders(spark: SparkSession, data_dir: str, limit: int = 1_000) -> DataFrame:
    """List the most recent orders.

    One row per rank, newest first, using each order's latest version. Staff use this list to process orders.
    """
    oms_orders = spark.read.schema(oms_schema(["qty"])).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return get_latest_orders(oms_orders, limit)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and amounts by sales channel and payment method.

    One row per channel and method. For orders with several payments, the last payment that has a method is used.
    """
    oms_orders = spark.read.schema(table_schema("oms_orders")).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return totals_by_payment(oms_orders)


def shop_oms_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile storefront orders against the OMS and flag mismatches.

    One row per order number in either source, with the ``outcome`` match, amount_differs, shop_only or oms_only.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    oms_orders = spark.read.schema(table_schema("oms_orders")).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    return reconcile_orders(shop_orders, oms_orders)


# --- DuckDB reference queries that the tests compare against ----------------------------------------------------------

STATUS_LABEL = """CASE status
    WHEN 'OSS01' THEN '상품준비중' WHEN 'OSS02' THEN '배송대기' WHEN 'OSS03' THEN '배송중' WHEN 'OSS04' THEN '배송완료'
    WHEN 'OSS05' THEN '구매확정' WHEN 'OSS06' THEN '취소' WHEN 'OSS07' THEN '교환' WHEN 'OSS08' THEN '반품'
    WHEN 'OSS09' THEN '환불' WHEN 'SHIPPED' THEN '배송중' WHEN 'PARTIAL_SHIPPED' THEN '부분배송'
    WHEN 'PARTIAL_CANCEL' THEN '부분취소' WHEN 'PARTIAL_EXCHANGE' THEN '부분교환'
    WHEN 'PARTIAL_CANCEL_RETURN' THEN '부분취소반품' WHEN 'PARTIAL_RETURN' THEN '부분반품' ELSE status END"""
DELIVERY_ADDRESS = trim(
    "coalesce(delivery.addr1, '') || ' ' || coalesce(delivery.addr2, '')"
)
UNITS = "coalesce(list_sum([coalesce(i.qty, 1) FOR i IN items]), 0)"

ORDER_LINES_EXPORT = f"""
WITH {CURRENT_ORDERS}
SELECT order_no, line_no, {parse_date("day")} AS order_date, orderer, coalesce(receiver_name, '') AS receiver,
    coalesce(receiver_phone, '') AS phone, coalesce(receiver_address, '') AS address,
    channel, product, option_name, qty, price, status
FROM lines WHERE {parse_date("day")} BETWEEN DATE '2025-02-01' AND DATE '2025-06-30'"""

SHIPPING_PICKING_LIST = f"""
WITH {CURRENT_ORDERS}
SELECT order_no, line_no, day AS order_date, channel, orderer, coalesce(delivery.receiver_name, '') AS receiver,
    coalesce(delivery.receiver_call, '') AS phone, coalesce(delivery.zipcode, '') AS zipcode,
    {DELIVERY_ADDRESS} AS address, product, option_name, qty, price
FROM waiting"""

ORDER_MEMO_REPORT = f"""
WITH {CURRENT_ORDERS}, noted AS (
    SELECT *, [m FOR m IN order_memos IF m.is_del IS DISTINCT FROM 'Y'] AS active FROM current_orders
)
SELECT order_no, ordered_at, orderer, coalesce(orderer_call, '') AS orderer_call, {STATUS_LABEL} AS status_label,
    channel, paid, goods, delivery_fee, discount, pay_method, coalesce(delivery.receiver_name, '') AS receiver,
    coalesce(delivery.receiver_call, '') AS receiver_call, coalesce(delivery.zipcode, '') AS zipcode,
    {DELIVERY_ADDRESS} AS address, coalesce(delivery.memo, '') AS delivery_memo,
    [struct_pack(
        product := coalesce(i.prod_name, ''), option_name := {options("i.option_info", ": ", " / ")},
        qty := coalesce(i.qty, 1), price := coalesce(i.item_price, 0), base_price := coalesce(i.base_item_price, 0),
        image_url := coalesce(i.image_url, ''), item_no := coalesce(i.order_section_item_no, '')
    ) FOR i IN noted.items] AS items,
    [struct_pack(
        memo := coalesce(m.memo, ''), author := coalesce(m.name, ''),
        written_at := replace(left(coalesce(m.wtime, ''), 16), 'T', ' '), is_done := coalesce(m.is_done, 'N')
    ) FOR m IN active] AS memos
FROM noted WHERE len(active) > 0"""

ORDER_STATUS_SUMMARY = f"""
WITH {CURRENT_ORDERS}
SELECT {STATUS_LABEL} AS status_label, count(*) AS order_count, sum(len(items))::BIGINT AS line_count,
    sum({UNITS})::BIGINT AS total_qty, sum(paid)::BIGINT AS paid_amount
FROM current_orders GROUP BY 1"""

ORDER_LINES_BY_TAB = f"""
WITH {CURRENT_ORDERS}
SELECT status AS tab, order_no, line_no, day AS order_date, channel, product, option_name, qty, price
FROM lines WHERE status IN ('OSS01', 'OSS02', 'OSS03', 'OSS04', 'OSS08')"""

WAITING_ORDERS = f"""
WITH {CURRENT_ORDERS}
SELECT order_no, seq, day AS order_date, channel, len(items) AS line_count, {UNITS}::BIGINT AS waiting_qty
FROM current_orders WHERE status = 'OSS02'"""

BACKLOG_BY_FAMILY = f"""
WITH {CURRENT_ORDERS}
SELECT family, sum(qty)::BIGINT AS waiting_qty, count(*) AS line_count, count(DISTINCT order_no) AS order_count,
    min({parse_date("day")}) AS oldest_order
FROM waiting GROUP BY family"""

BACKLOG_TOP_FAMILIES = f"""
WITH {CURRENT_ORDERS}
SELECT row_number() OVER (ORDER BY sum(qty) DESC, family)::INT AS rank, family, sum(qty)::BIGINT AS waiting_qty,
    (SELECT count(DISTINCT order_no) FROM waiting) AS total_orders, (SELECT count(*) FROM waiting) AS total_lines
FROM waiting GROUP BY family QUALIFY rank <= 5"""

RECENT_ORDERS = f"""
WITH {CURRENT_ORDERS}
SELECT row_number() OVER (ORDER BY coalesce(order_date, '') DESC, order_no DESC)::INT AS rank,
    order_no, ordered_at, status, channel, orderer, paid, len(items)::INT AS line_count
FROM current_orders QUALIFY rank <= 1000"""

PAYMENT_METHOD_MIX = f"""
WITH {CURRENT_ORDERS}
SELECT channel, pay_method, count(*) AS order_count, sum(paid)::BIGINT AS paid, sum(goods)::BIGINT AS goods,
    sum(delivery_fee)::BIGINT AS delivery_fee, sum(discount)::BIGINT AS discount
FROM current_orders GROUP BY channel, pay_method"""

SHOP_OMS_RECONCILIATION = """
WITH shop AS (
    SELECT order_no, coalesce(payment.payment_amount, 0) AS shop_amount, count(*) OVER versions AS copies
    FROM shop_orders WHERE order_no <> '' WINDOW versions AS (PARTITION BY order_no)
    QUALIFY seq = max(seq) OVER versions
), oms AS (
    SELECT order_no, coalesce(payment_price, 0) AS oms_amount, section_status_cd, count(*) OVER versions AS copies
    FROM oms_orders WHERE order_no <> '' WINDOW versions AS (PARTITION BY order_no) QUALIFY seq = max(seq) OVER versions
)
SELECT order_no,
    CASE WHEN oms_amount IS NULL THEN 'shop_only' WHEN shop_amount IS NULL THEN 'oms_only'
        WHEN shop_amount = oms_amount THEN 'match' ELSE 'amount_differs' END AS outcome,
    shop_amount, oms_amount, section_status_cd AS oms_status,
    coalesce(shop.copies, 0) AS shop_rows, coalesce(oms.copies, 0) AS oms_rows
FROM shop FULL JOIN oms USING (order_no)"""
