"""Pre-aggregated sales summaries: units, revenue and exact distinct orders for any period, without scanning lines.

Distinct counts are not additive, since an order may span products and days. Each order therefore gets a stable integer
surrogate key, and each summary stores the orders for one day and product as a bitmap. A bitmap union gives the distinct
orders for any set of days, and an intersection gives the orders that two products share. Keys are assigned in date and
product order, which keeps each bitmap within a small number of words.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_distinct,
    date_format,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    try_divide,
)

from storetally.bitmaps import bit_mask, bitmap_cardinality, bitmap_union, word_index
from storetally.columns import null_to_blank, null_to_zero, year_month
from storetally.inputs import (
    LINE_FIELDS,
    split_into_deliveries,
    oms_schema,
    table_schema,
)
from storetally.products import ALL, ranking_order, season_months, season_of
from storetally.sales import overwrite_product_sales, refresh_sales
from storetally.scaling import join_lookup, add_row_numbers, top_n_per_group
from storetally.shared_sql import REFRESHED_SALES, SEASON
from storetally.storage import DatePartitionedTable, Warehouse, materialize

SUMS = ("total_qty", "total_revenue")


def _sum_expressions() -> list[Column]:
    return [null_to_zero(F.sum(name)).alias(name) for name in SUMS]


def _with_amounts(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"total_qty": col("qty"), "total_revenue": col("qty") * col("price")}
    )


# --- Incremental refresh ----------------------------------------------------------------------------------------------


def assign_order_numbers(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Map each ``order_no`` in ``lines`` to its surrogate key, ``number``, appending new orders to ``order_numbers``."""
    table = warehouse["order_numbers"]
    first_line = F.min(struct("order_date", "product")).alias("first_line")
    orders = materialize(
        lines.filter(isnotnull("order_no")).groupBy("order_no").agg(first_line)
    )
    stored_keys = (
        table.read()
        if table.exists()
        else orders.limit(0).select("order_no", lit(0).alias("number"))
    )

    # Filter the stored keys with a semi join first, so a small refresh never shuffles the whole table.
    matched_keys = materialize(stored_keys.join(orders, "order_no", "left_semi"))
    new_keys = add_row_numbers(
        orders.join(matched_keys, "order_no", "left_anti"), ["first_line", "order_no"]
    )
    new_keys = new_keys.select(
        "order_no", (col("rank") + stored_keys.count()).alias("number")
    )
    table.append(new_keys)
    return materialize(matched_keys.union(new_keys))


def build_daily_summaries(lines: DataFrame, order_keys: DataFrame) -> DataFrame:
    """Aggregate units, revenue and an order bitmap per day and product. A null ``product`` marks the all-products total."""
    amounts = _with_amounts(lines).withColumn("product", null_to_blank("product"))
    order_totals = amounts.groupBy("order_date", "product", "order_no").agg(
        *_sum_expressions()
    )
    with_keys = join_lookup(order_totals, order_keys, ["order_no"], "product", "left")
    product_rollup = explode(array("product", lit(None))).alias("product")
    with_bits = with_keys.select(
        "order_date", product_rollup, word_index("number"), bit_mask("number"), *SUMS
    )
    return with_bits.groupBy("order_date", "product", "word").agg(
        bitmap_union(), *_sum_expressions()
    )


def refresh_summaries(warehouse: Warehouse) -> list[str]:
    """Incrementally refresh ``sales_summaries`` from ``product_sales`` and return the rebuilt day or month partitions.

    The summaries record the source table version they were built from, and only partitions written since then are
    recomputed. This works regardless of which job changed them or whether an earlier run was interrupted.
    """
    sales = warehouse["product_sales"]
    summaries = replace(warehouse, grain=sales.layout["grain"])["sales_summaries"]
    current_version = sales.versions.require_current().number
    processed_version = summaries.note("sales_version", 0)
    if current_version == processed_version:
        return []
    changed_partitions = sales.changed_since(processed_version)
    lines = sales.read_partitions(changed_partitions)
    summaries.replace_partitions(
        changed_partitions,
        build_daily_summaries(lines, assign_order_numbers(lines, warehouse)),
        sales_version=current_version,
    )
    return sorted(changed_partitions)


# --- Querying the summaries -------------------------------------------------------------------------------------------


def _merge_summaries(summaries: DataFrame, *keys: Column | str) -> DataFrame:
    return summaries.groupBy(*keys, "word").agg(bitmap_union(), *_sum_expressions())


def aggregate_summary_totals(summaries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate units, revenue and distinct order counts by the given keys."""
    return (
        _merge_summaries(summaries, *keys)
        .groupBy(*keys)
        .agg(*_sum_expressions(), bitmap_cardinality().alias("order_count"))
    )


def roll_up_by_month(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries by month and product. ``month`` is null for undated lines."""
    return _merge_summaries(
        summaries, trunc("order_date", "month").alias("month"), "product"
    )


def compute_period_totals(summaries: DataFrame) -> DataFrame:
    """Compute per-product and overall totals by month, season, year and all time (which includes undated lines)."""
    month = col("month")
    year = date_format("month", "yyyy")
    periods = array(
        year_month(month), concat(year, lit("-"), season_of(month)), year, lit(ALL)
    )
    with_period = (
        roll_up_by_month(summaries)
        .withColumn("period", explode(periods))
        .filter(isnotnull("period"))
    )
    return aggregate_summary_totals(with_period, "period", "product")


def period_leaders(summaries: DataFrame, limit: int = 10) -> DataFrame:
    """Return the best sellers and their ``order_share`` for each period in :func:`compute_period_totals`.

    ``period_orders`` counts distinct orders across all products. The share is null if the period has no order numbers.
    """
    totals = materialize(compute_period_totals(summaries))
    top_products = top_n_per_group(
        totals.filter(isnotnull("product")), ["period"], ranking_order(), limit
    )
    # One row per calendar period, so safe to broadcast.
    period_orders = totals.filter(isnull("product")).select(
        "period", col("order_count").alias("period_orders")
    )
    order_share = try_divide("order_count", "period_orders")
    return top_products.join(broadcast(period_orders), "period").withColumn(
        "order_share", order_share
    )


def get_top_product_names(summaries: DataFrame, limit: int) -> list[str]:
    """Return the names of the best-selling products across the given summaries."""
    product_totals = (
        summaries.filter(isnotnull("product"))
        .groupBy("product")
        .agg(*_sum_expressions())
    )
    return [row.product for row in product_totals.orderBy(*ranking_order()).take(limit)]


def attach_rates(summaries: DataFrame, anchors: Sequence[str]) -> DataFrame:
    """Compute attach rate and lift for each ``product`` ordered together with one of a few ``anchor`` products.

    ``attach_rate`` is the share of the anchor's orders that also contain the product; ``lift`` divides it by the
    product's share of all orders. Counts are exact. Bitmap words are joined only to the anchors' words, so the cost is
    one pass per anchor, and a word skewed by a bulk order is split across several tasks.
    """
    bitmaps = materialize(
        summaries.filter(isnotnull("word"))
        .groupBy("product", "word")
        .agg(bitmap_union())
    )
    order_counts = materialize(
        bitmaps.groupBy("product").agg(bitmap_cardinality().alias("product_orders"))
    )
    is_anchor = col("product").isin([*anchors])

    anchor_bitmaps = materialize(
        bitmaps.filter(is_anchor).toDF("anchor", "word", "anchor_bits")
    )
    candidate_pairs = join_lookup(bitmaps, anchor_bitmaps, ["word"], "product").filter(
        col("product") != col("anchor")
    )
    intersections = candidate_pairs.withColumn(
        "bits", col("bits").bitwiseAND(col("anchor_bits"))
    ).filter(col("bits") != 0)
    pair_counts = intersections.groupBy("anchor", "product").agg(
        bitmap_cardinality().alias("shared_orders")
    )

    # One row per anchor, so safe to broadcast.
    anchor_counts = broadcast(
        order_counts.filter(is_anchor).toDF("anchor", "anchor_orders")
    )
    total_orders = (
        order_counts.filter(isnull("product")).agg(F.max("product_orders")).scalar()
    )
    attach_rate = col("shared_orders") / col("anchor_orders")
    joined = pair_counts.join(anchor_counts, "anchor").join(order_counts, "product")
    counts = joined.select(
        "anchor", "product", "shared_orders", "anchor_orders", "product_orders"
    )
    return counts.withColumns(
        {
            "attach_rate": attach_rate,
            "lift": attach_rate * total_orders / col("product_orders"),
        }
    )


def read_period(
    table: DatePartitionedTable,
    first: date | None = None,
    last: date | None = None,
    year: int | None = None,
    season: str | None = None,
) -> DataFrame:
    """Read the rows matching all the given date filters, scanning only the relevant partitions."""
    if year:
        first = max(first or date.min, date(year, 1, 1))
        last = min(last or date.max, date(year, 12, 31))
    return table.read_between(first, last, season_months(season))


def sales_totals(
    warehouse: Warehouse,
    first: date | None = None,
    last: date | None = None,
    year: int | None = None,
    season: str | None = None,
    products: Sequence[str] = (),
) -> DataFrame:
    """Return one row of totals for a date range, year or season, across the given products (all by default)."""
    summaries = read_period(warehouse["sales_summaries"], first, last, year, season)
    return aggregate_summary_totals(
        summaries.filter(
            col("product").isin(*products) if products else isnull("product")
        )
    )


def product_seasons(
    warehouse: Warehouse,
    products: Sequence[str],
    year: int | None = None,
    season: str | None = None,
) -> DataFrame:
    """Aggregate the given products by year, season and option. Reads sales lines, since the summaries lack options.

    The lines are clustered by date and product, so only the data pages containing these products are read.
    """
    lines = read_period(warehouse["product_sales"], year=year, season=season).filter(
        col("product").isin([*products])
    )
    period_columns = F.year("order_date").alias("year"), season_of("order_date").alias(
        "season"
    )
    grouped = _with_amounts(lines).groupBy("product", *period_columns, "option_name")
    return grouped.agg(
        *_sum_expressions(), count_distinct("order_no").alias("order_count")
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def sales_rollup_refresh(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Build the sales summaries, refresh them after each batch of extracts, and compute totals for every period.

    Returns one row per period and product, plus a total per period with a null product, using only the summaries.
    """
    warehouse = Warehouse.temporary(spark)
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    overwrite_product_sales(stored_sales, warehouse)
    refresh_summaries(warehouse)
    oms_orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    for extracts in split_into_deliveries(oms_orders, deliveries):
        refresh_sales(extracts, warehouse)
        refresh_summaries(warehouse)
    return compute_period_totals(warehouse["sales_summaries"].read())


def rollup_best_sellers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Build summaries of the refreshed sales and use them to rank the best sellers of every month, season and year.

    Returns one row per period and rank, with the exact share of the period's orders that contain the product.
    """
    warehouse = Warehouse.temporary(spark)
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    overwrite_product_sales(stored_sales, warehouse)
    refresh_sales(
        spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
            f"{data_dir}/oms_orders.parquet"
        ),
        warehouse,
    )
    refresh_summaries(warehouse)
    return period_leaders(warehouse["sales_summaries"].read(), limit)


def rollup_attach_rates(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Build the sales summaries and use them to find the products bought together with each best seller.

    Returns one row per best seller and co-purchased product. Lift separates real association from general popularity.
    """
    warehouse = Warehouse.temporary(spark)
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    overwrite_product_sales(stored_sales, warehouse)
    refresh_summaries(warehouse)
    summaries = warehouse["sales_summaries"].read()
    return attach_rates(summaries, get_top_product_names(summaries, limit))


def best_seller_seasons(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Write the sales clustered by date and product, and compute seasonal totals for each best seller's options.

    Returns one row per best seller, year, season and option, for planning seasonal reorders.
    """
    warehouse = Warehouse.temporary(spark)
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    overwrite_product_sales(stored_sales, warehouse)
    product_totals = (
        warehouse["product_sales"]
        .read()
        .groupBy("product")
        .agg(F.sum("qty").alias("total_qty"))
    )
    return product_seasons(
        warehouse,
        [row.product for row in product_totals.orderBy(*ranking_order()).take(limit)],
    )


# --- DuckDB reference queries that the tests compare against ----------------------------------------------------------

_TOTALS = """sum(qty)::BIGINT AS total_qty, sum(qty * price)::BIGINT AS total_revenue,
    count(DISTINCT order_no) AS order_count"""

SALES_ROLLUP_REFRESH = f"""
WITH {REFRESHED_SALES}, in_periods AS (
    SELECT *, strftime(order_date, '%Y') AS y,
        unnest([strftime(order_date, '%Y-%m'), y || '-' || {SEASON}, y, 'all']) AS period
    FROM refreshed
)
SELECT period, product, {_TOTALS} FROM in_periods WHERE period IS NOT NULL GROUP BY period, ROLLUP (product)"""

ROLLUP_BEST_SELLERS = f"""
WITH totals AS ({SALES_ROLLUP_REFRESH})
SELECT period, row_number() OVER (PARTITION BY period ORDER BY total_qty DESC, product)::INT AS rank, product,
    total_qty, total_revenue, order_count, period_orders, order_count / nullif(period_orders, 0) AS order_share
FROM totals JOIN (SELECT period, order_count AS period_orders FROM totals WHERE product IS NULL) USING (period)
WHERE product IS NOT NULL QUALIFY rank <= 10"""

ROLLUP_ATTACH_RATES = """
WITH held AS (
    SELECT order_no, product, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT DISTINCT order_no, product FROM stored_sales WHERE order_no IS NOT NULL)
), shared AS (
    SELECT a.product AS anchor, b.product, count(*) AS shared_orders, a.orders AS anchor_orders,
        b.orders AS product_orders
    FROM held a JOIN held b ON a.order_no = b.order_no AND a.product <> b.product
    WHERE a.product IN (SELECT product FROM stored_sales GROUP BY product ORDER BY sum(qty) DESC, product LIMIT 10)
    GROUP BY ALL
)
SELECT *, shared_orders / anchor_orders AS attach_rate,
    attach_rate * (SELECT count(DISTINCT order_no) FROM held) / product_orders AS lift
FROM shared"""

BEST_SELLER_SEASONS = f"""
SELECT product, year(order_date)::INT AS year, {SEASON} AS season, option_name, {_TOTALS}
FROM stored_sales
WHERE product IN (SELECT product FROM stored_sales GROUP BY product ORDER BY sum(qty) DESC, product LIMIT 10)
GROUP BY ALL"""
