"""Product analytics over order lines: rankings, trends, returns, co-purchases and forecasts."""

import re
from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from math import ceil, isqrt
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    bit_xor,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    conv,
    count,
    count_distinct,
    dayofmonth,
    desc,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    last_day,
    lit,
    md5,
    min_by,
    months_between,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from storetally.columns import (
    null_to_zero,
    strip,
    truncate_text,
    within_date_range,
    year_month,
)
from storetally.inputs import LINE_FIELDS, oms_schema, table_schema
from storetally.orders import status_label
from storetally.sales import (
    merge_extracts,
    to_product_sales,
    clean_sales_exports,
    oms_lines_to_sales,
    product_code,
)
from storetally.scaling import (
    join_lookup,
    materialize_if_large,
    add_row_numbers,
    top_n_per_group,
    top_n_rows,
)
from storetally.shared_sql import (
    PRODUCT_CODE_FROM_NAME,
    EXPORT_LINES,
    REFRESHED_SALES,
    SEASON,
    shortened,
    trim,
)
from storetally.storage import checkpoint, materialize, write_csv

# --- Selling seasons and keywords -------------------------------------------------------------------------------------

# Selling seasons with their months and Korean names. Winter lies within one calendar year.
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
    "winter": (12, 1, 2),
}
SEASON_NAMES = {"spring": "봄", "summer": "여름", "fall": "가을", "winter": "겨울"}


def season_of(day: Column | str) -> Column:
    """Return the selling season of a date, or null if the date is null."""
    season_by_month = {
        month: season for season, months in SEASON_MONTHS.items() for month in months
    }
    return get(
        lit([season_by_month[month] for month in range(1, 13)]), F.month(day) - 1
    )


def season_months(season: str | None) -> tuple[int, ...] | None:
    """Return the months for an English or Korean season name, or ``None`` if the name is unknown."""
    return SEASON_MONTHS.get(
        {korean: name for name, korean in SEASON_NAMES.items()}.get(season, season)
    )


def matches_keyword(product: Column, keyword: str) -> Column:
    """Check whether the product name contains a keyword, ignoring case; ``%`` and ``_`` are wildcards.

    Caseless fragments such as Hangul are prefiltered with a plain substring match, so most names skip the regex.
    """
    caseless_parts = [
        part for part in re.split("[%_]", keyword) if part.lower() == part.upper()
    ]
    conditions = [product.contains(part) for part in caseless_parts]
    if caseless_parts != [keyword]:
        wildcards = {"%": ".*", "_": "."}
        pattern = "".join(wildcards.get(char, re.escape(char)) for char in keyword)
        conditions.append(product.rlike(f"(?ius){pattern}"))
    return reduce(and_, conditions)


# --- Rankings and trends over order lines (all statuses, including cancelled) -----------------------------------------

ALL = "all"
PERIOD = ["year", "season"]


def ranking_order() -> list[Column]:
    """Return the sort order for product rankings: units descending, with ties broken by name."""
    return [desc("total_qty"), asc("product")]


def _total_qty() -> Column:
    return F.sum("qty").alias("total_qty")


def _total_revenue() -> Column:
    return F.sum(col("qty") * col("price")).alias("total_revenue")


def _order_count() -> Column:
    # Spark shuffles a distinct count by group key and order number, which avoids skew from a hot product.
    return count_distinct("order_no").alias("order_count")


def _sale_dates() -> list[Column]:
    return [
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
    ]


def totals_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate units, distinct orders, revenue, and first and last sale dates by product name."""
    return sales.groupBy("product").agg(
        _total_qty(), _order_count(), _total_revenue(), *_sale_dates()
    )


def filter_year_season(
    sales: DataFrame, year: int | None = None, season: str | None = None
) -> DataFrame:
    """Filter order lines by year and by English or Korean season name. An unknown season is ignored."""
    if year:
        sales = sales.where(
            within_date_range(col("order_date"), date(year, 1, 1), date(year, 12, 31))
        )
    months = season_months(season)
    return sales.where(F.month("order_date").isin(*months)) if months else sales


def top_products(
    sales: DataFrame,
    limit: int = 20,
    year: int | None = None,
    season: str | None = None,
) -> DataFrame:
    """Return the best-selling products, optionally filtered by year or season.

    Counting distinct orders shuffles every line, so the top products are selected before their orders are counted.
    """
    lines = filter_year_season(sales, year, season)
    # At most ``limit`` rows, so safe to broadcast.
    top_names = (
        lines.groupBy("product")
        .agg(_total_qty())
        .orderBy(*ranking_order())
        .limit(limit)
        .select("product")
    )
    return top_n_rows(
        totals_by_product(lines.join(broadcast(top_names), "product")),
        ranking_order(),
        limit,
    )


def yearly_best_sellers(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return each year's best sellers with the year's distinct order count across all products."""
    dated_sales = sales.withColumn("year", F.year("order_date")).where(
        isnotnull("year")
    )
    ranked = top_n_per_group(
        dated_sales.groupBy("year", "product").agg(_total_qty()),
        ["year"],
        ranking_order(),
        limit,
    )
    # One row per calendar year, so safe to broadcast.
    yearly_orders = dated_sales.groupBy("year").agg(_order_count().alias("year_orders"))
    return ranked.join(broadcast(yearly_orders), "year")


def _periods(day: str) -> Column:
    """Explode a date into its (year, season) periods. A null date maps to the all-time period only."""
    years = [lit(ALL), F.year(day).cast("string")]
    seasons = [lit(ALL), season_of(day)]
    periods = [
        struct(year.alias("year"), season.alias("season"))
        for year in years
        for season in seasons
    ]
    return inline(when(isnull(day), array(periods[0])).otherwise(array(*periods)))


def period_best_sellers(sales: DataFrame, limit: int) -> DataFrame:
    """Return the best sellers for every ``year`` and ``season``, where either may be ``all``.

    Lines are pre-aggregated by product and season, leaving at most four rows per product per year. These are
    repartitioned by product and rolled up into periods without a further shuffle.
    """
    season_totals = sales.groupBy(
        "product", F.year("order_date"), season_of("order_date")
    ).agg(_total_qty(), _total_revenue(), *_sale_dates())
    period_totals = (
        season_totals.repartition("product")
        .select("*", _periods("first_sale"))
        .groupBy(*PERIOD, "product")
        .agg(
            F.sum("total_qty").alias("total_qty"),
            F.sum("total_revenue").alias("total_revenue"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
    )
    return top_n_per_group(period_totals, PERIOD, ranking_order(), limit)


def with_period_orders(ranked: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``order_count`` to :func:`period_best_sellers`, counting distinct orders for those products only.

    ``ranked`` holds a fixed number of rows per calendar period, so it is safe to broadcast.
    """
    join_keys = [*PERIOD, "product"]
    ranked = broadcast(checkpoint(ranked))
    lines = sales.join(ranked, "product", "left_semi").select(
        "product", "order_no", _periods("order_date")
    )
    return (
        lines.join(ranked, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(_order_count())
        .join(ranked, join_keys)
    )


def pivot_monthly_units(sales: DataFrame) -> DataFrame:
    """Pivot monthly units into columns ``m01`` to ``m12``, one row per year. A month without lines is null."""
    month = F.month("order_date")
    month_cols = (
        F.sum(when(month == m, col("qty"))).alias(f"m{m:02d}") for m in range(1, 13)
    )
    return (
        sales.where(isnotnull("order_date"))
        .groupBy(F.year("order_date").alias("year"))
        .agg(*month_cols, _total_qty())
    )


def monthly_trend(sales: DataFrame, keywords: Sequence[str] = ("",)) -> DataFrame:
    """Aggregate monthly units and distinct orders for the products matching each keyword; ``''`` matches all."""
    matches = (
        when(matches_keyword(col("product"), keyword), keyword)
        for keyword in dict.fromkeys(keywords)
    )
    matched_sales = sales.withColumn("keyword", explode(array(*matches))).where(
        isnotnull("keyword")
    )
    grouped = matched_sales.groupBy(
        "keyword", trunc("order_date", "month").alias("yearmonth")
    )
    return grouped.agg(_total_qty(), _order_count()).withColumn(
        "yearmonth", year_month("yearmonth")
    )


def totals_by_code(sales: DataFrame) -> DataFrame:
    """Aggregate sales by product code, consolidating a renamed product under its best-selling name."""
    code = product_code("product").alias("product_code")
    name_totals = sales.groupBy("product").agg(_total_qty(), _total_revenue())
    code_totals = name_totals.groupBy(code).agg(
        min_by("product", struct(-col("total_qty"), "product")).alias("main_name"),
        count("*").alias("name_count"),
        F.sum("total_qty").alias("total_qty"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    return code_totals.join(
        sales.groupBy(code).agg(_order_count()), "product_code"
    ).select(
        "product_code",
        "main_name",
        "name_count",
        "total_qty",
        "order_count",
        "total_revenue",
    )


def compare_rankings(before: DataFrame, after: DataFrame, limit: int = 20) -> DataFrame:
    """Return the best sellers in the ``after`` sales snapshot, with their units and rank in ``before``."""
    previous_ranks = add_row_numbers(
        before.groupBy("product").agg(_total_qty()), ranking_order(), "previous_rank"
    )
    current_ranks = top_products(after, limit).drop("first_sale", "last_sale")
    joined = current_ranks.join(
        previous_ranks.withColumnRenamed("total_qty", "previous_qty"), "product", "left"
    )
    return joined.select(*current_ranks.columns, "previous_qty", "previous_rank")


def sales_coverage(sales: DataFrame) -> DataFrame:
    """Return a one-row summary: whether any sales exist, the line count, the years covered and the last sale date."""
    return sales.agg(
        (count("*") > 0).alias("has_sales"),
        count("*").alias("sales_lines"),
        sort_array(collect_set(F.year("order_date"))).alias("sales_years"),
        F.max("order_date").alias("last_sale"),
    )


# --- Sales report -----------------------------------------------------------------------------------------------------

REPORTED_BEST_SELLERS = 30


def write_sales_report(lines: DataFrame, output: str) -> dict[str, str]:
    """Write all-time best sellers, yearly best sellers and monthly units as CSV, and return the output directories."""
    reports = {
        "best_sellers": top_products(lines, REPORTED_BEST_SELLERS).orderBy("rank"),
        "best_sellers_per_year": yearly_best_sellers(lines).orderBy("year", "rank"),
        "monthly_units": pivot_monthly_units(lines).orderBy("year"),
    }
    return {name: write_csv(df, output, f"{name}.csv") for name, df in reports.items()}


# --- Return rates and option mix --------------------------------------------------------------------------------------

# Status labels for sales cancelled before shipping, and for returned or refunded sales.
CANCELLED = ("취소",)
RETURNED = ("반품", "환불")

# Format: "key:value, key:value". Values may contain commas, so a comma is a delimiter only if another key follows.
OPTION_SEPARATOR = r", (?=[^:,]*:)"


def return_rates(sales: DataFrame) -> DataFrame:
    """Compute each product's cancelled and returned units, and its ``net_revenue`` excluding them.

    Only lines with a positive quantity are included. ``return_rate`` is returned units divided by non-cancelled
    units, or null if all were cancelled. Partial cancellations and returns do not identify the affected
    lines, so those lines count as sold.
    """
    label, qty = col("label"), col("qty")

    def sum_if(value: Column, condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, value)))

    lines = sales.where(qty > 0).withColumn("label", status_label(col("status")))
    totals = lines.groupBy("product").agg(
        F.sum(qty).alias("ordered_qty"),
        sum_if(qty, label.isin(*CANCELLED)).alias("cancelled_qty"),
        sum_if(qty, label.isin(*RETURNED)).alias("returned_qty"),
        sum_if(qty * col("price"), ~label.isin(*CANCELLED, *RETURNED)).alias(
            "net_revenue"
        ),
    )
    return totals.withColumn(
        "return_rate",
        try_divide("returned_qty", col("ordered_qty") - col("cancelled_qty")),
    )


def option_mix(sales: DataFrame) -> DataFrame:
    """Compute each product's units per ``option`` and ``value``, such as size M, and their ``share`` of that option.

    Only lines with a positive quantity are included, and text without a key is dropped. Lines are pre-aggregated
    by variant, so each distinct option string is parsed once per product.
    """
    variants = (
        sales.where(col("qty") > 0)
        .groupBy("product", "option_name")
        .agg(F.sum("qty").alias("qty"))
    )
    pairs = variants.withColumn("pair", explode(split("option_name", OPTION_SEPARATOR)))
    parts = split("pair", ":", 2)
    value_totals = materialize(
        pairs.where(col("pair").contains(":"))
        .groupBy(
            "product", strip(parts[0]).alias("option"), strip(parts[1]).alias("value")
        )
        .agg(F.sum("qty").alias("total_qty"))
    )
    # Free-text options have unbounded cardinality, so join the totals back instead of using a window.
    join_keys = ["product", "option"]
    option_totals = materialize_if_large(
        value_totals.groupBy(*join_keys).agg(
            F.sum("total_qty").alias("option_qty"), count("*").alias("values")
        )
    )
    joined = join_lookup(
        value_totals, option_totals, join_keys, "value", frequency="values"
    )
    return joined.select(
        *value_totals.columns, (col("total_qty") / col("option_qty")).alias("share")
    )


# --- Exact co-purchase counts for orders of any size ------------------------------------------------------------------
# Generating an order's product pairs is quadratic, so it is done only for orders up to a fixed size, which bounds the
# pairs per line. Pairs in larger, *bulk* orders are never fully enumerated:
# - For each pair found in regular orders, its shared bulk orders are looked up individually.
# - For any other companion, the product's bulk order count is an upper bound on shared orders. A product's top N is
#   final if its Nth known companion exceeds that bound.
# - The remaining products are grouped into equivalence *classes* with identical sets of bulk orders. Only the first
#   few names in a class can be top companions. Each task compares a tile of classes with a tile of these candidates
#   and keeps only the top N.

BULK_ABOVE = 256
ITEMS_PER_TILE = 1_000_000


def find_co_purchases(
    sales: DataFrame, limit: int = 5, bulk_threshold: int = BULK_ABOVE
) -> DataFrame:
    """Return each product's top co-purchased products by shared orders, with their share of its orders.

    Orders with more than ``bulk_threshold`` lines use a different algorithm, which does not affect the result.
    """
    lines = sales.where((col("order_no") != "") & (col("product") != "")).select(
        "order_no", "product"
    )
    order_sizes = sales.where(col("order_no") != "").groupBy("order_no").count()
    bulk_orders = materialize(order_sizes.where(col("count") > bulk_threshold))

    if bulk_orders.isEmpty():
        return _rank_co_purchases(_count_shared_orders(lines), limit)
    regular_counts = _count_shared_orders(
        join_lookup(lines, bulk_orders, ["order_no"], "product", "left_anti")
    )
    bulk_items = join_lookup(
        lines, bulk_orders, ["order_no"], "product", "left_semi"
    ).distinct()
    return _rank_co_purchases(
        _add_bulk_orders(materialize(regular_counts), materialize(bulk_items), limit),
        limit,
    )


def _rank_co_purchases(pair_counts: DataFrame, limit: int) -> DataFrame:
    """Rank pairs per product. The self-pair supplies the product's order count, so it is ranked first, then dropped."""
    is_companion = col("product") != col("companion")
    ranked = top_n_per_group(
        pair_counts,
        ["product"],
        [is_companion, desc("shared_orders"), "companion"],
        limit + 1,
    )
    order_count = F.max("shared_orders").over(Window.partitionBy("product"))
    metrics = {
        "rank": col("rank") - 1,
        "product_orders": order_count,
        "share": col("shared_orders") / order_count,
    }
    return ranked.withColumns(metrics).where(is_companion)


def _count_shared_orders(lines: DataFrame) -> DataFrame:
    """Count each product pair once, in name order, then emit both directions. Orders must be of bounded size."""
    baskets = lines.groupBy("order_no").agg(
        sort_array(collect_set("product")).alias("basket")
    )
    basket_items = baskets.select(
        "basket", posexplode("basket").alias("earlier", "product")
    )
    pairs = basket_items.select(
        "product", explode(F.slice("basket", 1, col("earlier") + 1)).alias("companion")
    )
    counts = pairs.groupBy("product", "companion").agg(
        count("*").alias("shared_orders")
    )
    pair = struct("product", "companion")
    swapped = struct(
        col("companion").alias("product"), col("product").alias("companion")
    )
    directed_pairs = when(col("product") == col("companion"), array(pair)).otherwise(
        array(pair, swapped)
    )
    return counts.select(inline(directed_pairs), "shared_orders")


def _compute_bulk_signatures(bulk_items: DataFrame) -> DataFrame:
    """Compute ``bulk_orders`` and ``class`` (a 128-bit digest of those orders) per product, without collecting them."""
    digest = md5("order_no")
    digest_halves = (
        bit_xor(conv(substring(digest, start, 16), 16, -10).cast("bigint"))
        for start in (1, 17)
    )
    return bulk_items.groupBy("product").agg(
        concat_ws(":", count("*"), *map(F.hex, digest_halves)).alias("class"),
        count("*").alias("bulk_orders"),
    )


def _add_bulk_orders(
    regular_counts: DataFrame, bulk_items: DataFrame, limit: int
) -> DataFrame:
    """Add bulk orders to the regular pair counts, and include the top pairs that occur only in bulk orders."""
    signatures = materialize(_compute_bulk_signatures(bulk_items))
    self_pairs = signatures.select(
        "product",
        col("product").alias("companion"),
        col("bulk_orders").alias("shared_orders"),
    )
    counts = regular_counts.unionByName(self_pairs).unionByName(
        _count_shared_bulk_orders(regular_counts, signatures, bulk_items)
    )
    known_pairs = materialize(
        counts.groupBy("product", "companion").agg(
            F.sum("shared_orders").alias("shared_orders")
        )
    )

    sort_order = [desc("shared_orders"), "companion"]
    ranked = top_n_per_group(
        known_pairs.where(col("product") != col("companion")),
        ["product"],
        sort_order,
        limit,
    )
    cutoffs = signatures.join(ranked.where(col("rank") == limit), "product", "left")
    unresolved = cutoffs.where(
        isnull("rank") | (col("shared_orders") <= col("bulk_orders"))
    )
    unresolved = materialize(unresolved.select("product", "class"))

    # Keep one extra candidate, because a product cannot be its own companion.
    names = top_n_per_group(signatures, ["class"], ["product"], limit + 1)
    representatives = unresolved.groupBy("class").agg(F.min("product").alias("product"))
    top_matches = top_n_per_group(
        _best_in_tiles(bulk_items, representatives, names, limit + 1),
        ["class"],
        sort_order,
        limit + 1,
    )
    class_matches = top_matches.groupBy("class").agg(
        collect_list(struct("companion", "shared_orders")).alias("offers")
    )
    bulk_pairs = join_lookup(
        unresolved, materialize(class_matches), ["class"], "product"
    ).select("product", inline("offers"))
    candidates = known_pairs.unionByName(bulk_pairs)
    return candidates.groupBy("product", "companion").agg(
        F.max("shared_orders").alias("shared_orders")
    )


def _count_shared_bulk_orders(
    pairs: DataFrame, signatures: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Count the bulk orders shared by each pair, joining from the product with fewer bulk orders."""
    order_counts = signatures.select("product", "bulk_orders")
    enriched = join_lookup(
        pairs.select("product", "companion"), order_counts, ["product"], "companion"
    )
    enriched = join_lookup(
        enriched,
        order_counts.toDF("companion", "other_orders"),
        ["companion"],
        "product",
    )
    tiebreak = (col("bulk_orders") == col("other_orders")) & (
        col("product") < col("companion")
    )
    probe_pairs = materialize(
        enriched.where((col("bulk_orders") < col("other_orders")) | tiebreak)
    )
    shared_orders = probe_pairs.join(bulk_items, "product").join(
        bulk_items.withColumnRenamed("product", "companion"),
        ["companion", "order_no"],
        "left_semi",
    )
    counts = shared_orders.groupBy("product", "companion").agg(
        count("*").alias("shared_orders")
    )
    return counts.union(counts.select("companion", "product", "shared_orders"))


def _best_in_tiles(
    bulk_items: DataFrame, askers: DataFrame, names: DataFrame, limit: int
) -> DataFrame:
    """For each tile and ``class`` in ``askers``, find the candidates in ``names`` with the most shared bulk orders.

    The tile count roughly matches the shuffle partition count, and grows if a tile would not fit in a task.
    """
    num_partitions = int(
        bulk_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grid_size = max(isqrt(num_partitions), bulk_items.count() // ITEMS_PER_TILE + 1)
    bucket = pmod(xxhash64("product"), lit(grid_size))
    all_buckets = explode(sequence(lit(0), lit(grid_size - 1)))

    def assign_tiles(
        products: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        items = join_lookup(bulk_items, materialize(products), ["product"], "order_no")
        return items.select(
            "*", bucket.alias(hash_axis), all_buckets.alias(replicate_axis)
        )

    def count_tile(tile: pd.DataFrame) -> pd.DataFrame:
        class_items = tile[tile["class"].notna()]
        candidate_items = tile[tile["class"].isna()]
        codes, companions = pd.factorize(candidate_items["product"], sort=True)
        codes_by_order = {
            order: codes[idx]
            for order, idx in candidate_items.groupby("order_no").indices.items()
        }
        top_matches = []
        for class_id, orders in class_items[
            class_items["order_no"].isin(codes_by_order)
        ].groupby("class")["order_no"]:
            unique_codes, counts = np.unique(
                np.concatenate([codes_by_order[order] for order in orders]),
                return_counts=True,
            )
            top_matches += [
                (class_id, companions[unique_codes[i]], counts[i])
                for i in np.argsort(-counts, kind="stable")[:limit]
            ]
        return pd.DataFrame(
            top_matches, columns=["class", "companion", "shared_orders"]
        )

    row_items = assign_tiles(askers, "row", "column")
    col_items = assign_tiles(names.select("product"), "column", "row")
    tiles = row_items.unionByName(col_items, allowMissingColumns=True).repartition(
        num_partitions, "row", "column"
    )
    output_schema = "class string, companion string, shared_orders long"
    return tiles.groupBy("row", "column").applyInPandas(count_tile, output_schema)


# --- Approximate aggregations in bounded memory -----------------------------------------------------------------------

# 2^12 registers: at most 4 KiB per product, with a standard error of 1.6%.
ORDER_SKETCH_BITS = 12


def running_product_totals(sales: DataFrame) -> DataFrame:
    """Compute exact product totals and a HyperLogLog order estimate, since streaming has no exact distinct count."""
    # The sketch ignores empty strings, so order numbers are hashed first.
    order_hash = when(col("order_no").isNotNull(), xxhash64("order_no"))
    return sales.groupBy("product").agg(
        F.sum("qty").alias("total_qty"),
        F.sum(col("qty") * col("price")).alias("total_revenue"),
        F.max("order_date").alias("last_sale"),
        hll_sketch_estimate(hll_sketch_agg(order_hash, ORDER_SKETCH_BITS)).alias(
            "order_estimate"
        ),
    )


def best_sellers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the products with at least ``share`` of a year's units, in one pass with bounded memory.

    Each task keeps a weighted Misra-Gries summary per year (Agarwal et al., "Mergeable summaries",
    2012). It never overestimates, and underestimates by less than a quarter of ``share`` of the year's
    units. Every product that reaches ``share`` is therefore reported, and none below three quarters of it.
    """
    max_counters = ceil(4 / share)
    schema = pa.schema({"year": pa.int32(), "product": pa.string(), "qty": pa.int64()})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, dropped_qty = schema.empty_table(), {}
        for batch in batches:
            combined = pa.concat_tables(
                [summary, pa.Table.from_batches([batch]).cast(schema)]
            )
            sums = combined.group_by(["year", "product"], use_threads=False).aggregate(
                [("qty", "sum")]
            )
            years = sums["year"].to_numpy()
            units = sums["qty_sum"].to_numpy().copy()
            for year in np.unique(years).tolist():
                counts = units[years == year]
                if len(counts) > max_counters:
                    decrements = np.minimum(
                        counts,
                        np.partition(counts, -max_counters - 1)[-max_counters - 1],
                    )
                    units[years == year] -= decrements
                    dropped_qty[year] = dropped_qty.get(year, 0) + int(decrements.sum())
            summary = pa.table(
                [sums["year"], sums["product"], units], schema=schema
            ).filter(units > 0)
        yield from summary.to_batches()
        # Emit the units subtracted from the counters under a null product to keep the yearly total exact.
        yield pa.record_batch(
            [list(dropped_qty), [None] * len(dropped_qty), list(dropped_qty.values())],
            schema=schema,
        )

    valid_sales = sales.where(col("order_date").isNotNull() & (col("qty") > 0))
    summaries = valid_sales.select(
        F.year("order_date").alias("year"), "product", "qty"
    ).mapInArrow(summarize_partition, "year int, product string, qty bigint")
    merged = checkpoint(
        summaries.groupBy("year", "product").agg(F.sum("qty").alias("qty_estimate"))
    )
    # One row per calendar year, so safe to broadcast.
    yearly_totals = merged.groupBy("year").agg(F.sum("qty_estimate").alias("year_qty"))
    is_heavy_hitter = col("product").isNotNull() & (
        col("qty_estimate") >= col("year_qty") * 0.75 * share
    )
    return merged.join(broadcast(yearly_totals), "year").where(is_heavy_hitter)


# --- Monthly demand forecast using exponential smoothing --------------------------------------------------------------

HISTORY_MONTHS = 12
# Candidate weights for the most recent month. A weight of 1 simply repeats that month's daily rate.
SMOOTHING_WEIGHTS = [step / 10 for step in range(1, 11)]


def _days_in_month(month: Column) -> Column:
    return dayofmonth(last_day(month))


def monthly_histories(sales: DataFrame) -> DataFrame:
    """Compute average daily ``rates`` for the 12 months before the latest month, for each product sold in them."""
    month = trunc("order_date", "month")
    monthly = sales.groupBy("product", month.alias("month")).agg(
        F.sum("qty").alias("qty")
    )
    monthly = monthly.withColumn("target", sales.agg(F.max(month)).scalar())
    monthly = monthly.withColumn("back", months_between("target", "month").cast("int"))

    def sum_at_lag(value: Column, lag: int) -> Column:
        return null_to_zero(F.sum(when(col("back") == lag, value)))

    qty = col("qty")
    daily_rate = qty / _days_in_month(col("month"))
    histories = (
        monthly.where(col("back") <= HISTORY_MONTHS)
        .groupBy("product", "target")
        .agg(
            array(
                *(sum_at_lag(daily_rate, lag) for lag in range(HISTORY_MONTHS, 0, -1))
            ).alias("rates"),
            sum_at_lag(qty, 1).alias("previous_qty"),
            sum_at_lag(qty, 0).alias("actual_qty"),
            F.max("back").alias("oldest"),
        )
    )
    return histories.where(col("oldest") > 0).drop("oldest")


def _exponential_smoothing(weight: Column) -> Column:
    """Smooth ``rates`` and return the final ``level`` and the total absolute one-step-ahead ``error``."""

    def update_state(state: Column, rate: Column) -> Column:
        residual = rate - state["level"]
        return struct(
            (state["level"] + weight * residual).alias("level"),
            (state["error"] + F.abs(residual)).alias("error"),
        )

    initial_state = struct(get("rates", 0).alias("level"), lit(0.0).alias("error"))
    return aggregate(F.slice("rates", 2, HISTORY_MONTHS), initial_state, update_state)


def forecast_demand(sales: DataFrame) -> DataFrame:
    """Forecast the latest month's units from the preceding months, and return them with the actuals.

    A single smoothing weight is fitted for all products by minimizing the total absolute error over
    the preceding months. The latest month is held out from fitting.
    """
    histories = checkpoint(monthly_histories(sales))
    trials = histories.withColumn("weight", explode(lit(SMOOTHING_WEIGHTS)))
    errors = trials.groupBy("weight").agg(
        F.round(F.sum(_exponential_smoothing(col("weight"))["error"]), 6).alias("error")
    )
    fitted = histories.withColumn(
        "weight", errors.agg(min_by("weight", struct("error", -col("weight")))).scalar()
    )
    forecast = greatest(
        _exponential_smoothing(col("weight"))["level"], lit(0.0)
    ) * _days_in_month(col("target"))
    return fitted.select(
        "product",
        year_month("target").alias("target_month"),
        "previous_qty",
        "actual_qty",
        forecast.alias("forecast_qty"),
    )


# --- Named queries ----------------------------------------------------------------------------------------------------

WATCHED_KEYWORDS = ("", "denim", "티셔츠", "린넨%셔츠")


def top_products_all_time(
    spark: SparkSession, data_dir: str, limit: int = REPORTED_BEST_SELLERS
) -> DataFrame:
    """Rank the best sellers across all exports.

    One row per rank by units, with order count, revenue and a truncated name for reports. Includes cancelled lines.
    """
    export_rows = spark.read.schema(table_schema("export_rows")).parquet(
        f"{data_dir}/export_rows.parquet"
    )
    sales = clean_sales_exports(export_rows)
    short_name = truncate_text(col("product"), 52).alias("short_name")
    ranked = top_products(sales, limit)
    return ranked.select(
        "rank", "product", short_name, "total_qty", "order_count", "total_revenue"
    )


def top_products_per_year(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank each year's best sellers in the exports, with the year's order count.

    One row per year and rank. The order count covers all products, to give context for the units sold.
    """
    export_rows = spark.read.schema(table_schema("export_rows")).parquet(
        f"{data_dir}/export_rows.parquet"
    )
    sales = clean_sales_exports(export_rows)
    short_name = truncate_text(col("product"), 48).alias("short_name")
    ranked = yearly_best_sellers(sales, limit)
    return ranked.select(
        "year", "rank", "product", short_name, "total_qty", "year_orders"
    )


def monthly_quantity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the units in the exports by year and month.

    One row per year, to show seasonality. A month without lines is null rather than 0.
    """
    export_rows = spark.read.schema(table_schema("export_rows")).parquet(
        f"{data_dir}/export_rows.parquet"
    )
    sales = clean_sales_exports(export_rows)
    return pivot_monthly_units(sales)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored sales by product.

    One row per product name: units, distinct orders, revenue, and first and last sale dates.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return totals_by_product(stored_sales)


def top_products_by_season(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Rank the best sellers for every year and season, including rollups.

    One row per year, season and rank, where year or season may be ``all``. Covers every ranking staff can request.
    """
    sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return with_period_orders(period_best_sellers(sales, limit), sales).select(
        "year",
        "season",
        "rank",
        "product",
        "total_qty",
        "order_count",
        "total_revenue",
        "first_sale",
        "last_sale",
    )


def product_monthly_trend(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = WATCHED_KEYWORDS
) -> DataFrame:
    """Aggregate monthly units and orders for the products that match each keyword.

    One row per keyword and month. ``''`` matches all products, case is ignored, and ``%`` and ``_`` are wildcards.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return monthly_trend(stored_sales, keywords)


def product_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product code, so that a renamed product counts as one.

    One row per code, labelled with its best-selling name. Products without a code are grouped under ``''``.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return totals_by_code(stored_sales)


def refreshed_product_ranking(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Rank the best sellers after merging the order extracts, with their previous units and rank.

    One row per rank. The previous units and rank are null for products that appear only in the extracts.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    existing_sales = to_product_sales(stored_sales)
    oms_orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    extracted_sales = oms_lines_to_sales(oms_orders)
    return compare_rankings(
        existing_sales, merge_extracts(existing_sales, extracted_sales), limit
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Find the products most often ordered with each product.

    One row per product and companion, for planning bundles. Counts are exact, for orders of any size.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return find_co_purchases(stored_sales, limit)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cancelled units, returned units and net revenue.

    One row per product. The rankings include every status, so a best seller may still have a high return rate.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return return_rates(stored_sales)


def product_option_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's units by size, colour and any other option.

    One row per product, option and value. The shares give the proportions to use when restocking.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return option_mix(stored_sales)


def approx_best_sellers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the products with at least a given share of a year's units, in bounded memory.

    One row per year and product. There are no false negatives, but products just below the threshold may appear.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return best_sellers(stored_sales, share)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's units for the latest month from the months before it.

    One row per product sold in the year before that month, with actual units for evaluating the forecast.
    """
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    return forecast_demand(stored_sales)


# --- Equivalent DuckDB SQL queries, used as a reference in tests ------------------------------------------------------

TOTALS = """sum(qty)::BIGINT AS total_qty, count(DISTINCT order_no) AS order_count,
    sum(qty * price)::BIGINT AS total_revenue"""
SALE_DATES = "min(order_date) AS first_sale, max(order_date) AS last_sale"

TOP_PRODUCTS_ALL_TIME = f"""
WITH {EXPORT_LINES}
SELECT row_number() OVER (ORDER BY sum(qty) DESC, product)::INT AS rank, product,
    {shortened("product", 52)} AS short_name, {TOTALS}
FROM lines GROUP BY product QUALIFY rank <= 30"""

TOP_PRODUCTS_PER_YEAR = f"""
WITH {EXPORT_LINES}, years AS (
    SELECT year(order_date)::INT AS year, count(DISTINCT order_no) AS year_orders FROM lines GROUP BY 1
)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY sum(qty) DESC, product)::INT AS rank, product,
    {shortened("product", 48)} AS short_name, sum(qty)::BIGINT AS total_qty, year_orders
FROM lines JOIN years ON year = year(order_date) GROUP BY year, product, year_orders QUALIFY rank <= 10"""

MONTHLY_QUANTITY_GRID = f"""
WITH {EXPORT_LINES}
SELECT year(order_date)::INT AS year,
    {", ".join(f"(sum(qty) FILTER (month(order_date) = {month}))::BIGINT AS m{month:02d}" for month in range(1, 13))},
    sum(qty)::BIGINT AS total_qty
FROM lines GROUP BY 1"""

PRODUCT_TOTALS = (
    f"SELECT product, {TOTALS}, {SALE_DATES} FROM stored_sales GROUP BY product"
)

TOP_PRODUCTS_BY_SEASON = f"""
WITH totals AS (
    SELECT if(grouping(y) = 1, 'all', y::TEXT) AS year, if(grouping(s) = 1, 'all', s) AS season, product,
        {TOTALS}, {SALE_DATES}
    FROM (SELECT *, year(order_date) AS y, {SEASON} AS s FROM stored_sales) GROUP BY product, CUBE (y, s)
)
SELECT year, season, row_number() OVER (PARTITION BY year, season ORDER BY total_qty DESC, product)::INT AS rank,
    * EXCLUDE (year, season)
FROM totals WHERE year IS NOT NULL AND season IS NOT NULL QUALIFY rank <= 20"""

PRODUCT_MONTHLY_TREND = """
SELECT keyword, strftime(order_date, '%Y-%m') AS yearmonth, sum(qty)::BIGINT AS total_qty,
    count(DISTINCT order_no) AS order_count
FROM stored_sales JOIN (VALUES (''), ('denim'), ('티셔츠'), ('린넨%셔츠')) watched(keyword)
    ON product ILIKE '%' || keyword || '%'
GROUP BY ALL"""

PRODUCT_CODE_TOTALS = f"""
WITH coded AS (
    SELECT *, {PRODUCT_CODE_FROM_NAME} AS product_code, sum(qty) OVER (PARTITION BY product) AS name_qty FROM stored_sales
)
SELECT product_code, first(product ORDER BY name_qty DESC, product) AS main_name, count(DISTINCT product) AS name_count,
    {TOTALS}
FROM coded GROUP BY product_code"""

REFRESHED_PRODUCT_RANKING = f"""
WITH {REFRESHED_SALES}, best AS (
    SELECT row_number() OVER (ORDER BY sum(qty) DESC, product)::INT AS rank, product, {TOTALS}
    FROM refreshed GROUP BY product QUALIFY rank <= 20
), earlier AS (
    SELECT product, sum(qty)::BIGINT AS previous_qty,
        row_number() OVER (ORDER BY sum(qty) DESC, product) AS previous_rank
    FROM stored_sales GROUP BY product
)
SELECT * FROM best LEFT JOIN earlier USING (product)"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT order_no, product, count(*) OVER (PARTITION BY product) AS product_orders
    FROM stored_sales WHERE order_no <> '' AND product <> '' GROUP BY order_no, product
)
SELECT a.product, row_number() OVER (PARTITION BY a.product ORDER BY count(*) DESC, b.product)::INT AS rank,
    b.product AS companion, count(*) AS shared_orders, a.product_orders, count(*) / a.product_orders AS share
FROM items a JOIN items b ON a.order_no = b.order_no AND a.product <> b.product
GROUP BY a.product, b.product, a.product_orders QUALIFY rank <= 5"""

PRODUCT_RETURN_RATES = """
WITH lines AS (
    SELECT *, status IN ('취소', 'OSS06') AS cancelled, status IN ('반품', '환불', 'OSS08', 'OSS09') AS returned
    FROM stored_sales WHERE qty > 0
)
SELECT product, sum(qty)::BIGINT AS ordered_qty, sum(if(cancelled, qty, 0))::BIGINT AS cancelled_qty,
    sum(if(returned, qty, 0))::BIGINT AS returned_qty,
    sum(if(cancelled OR returned, 0, qty * price))::BIGINT AS net_revenue,
    returned_qty / nullif(ordered_qty - cancelled_qty, 0) AS return_rate
FROM lines GROUP BY product"""

PRODUCT_OPTION_MIX = rf"""
WITH pairs AS (
    SELECT product, qty,
        unnest(string_split(regexp_replace(option_name, ', ([^:,]*:)', chr(31) || '\1', 'g'), chr(31))) AS pair
    FROM stored_sales WHERE qty > 0
), totals AS (
    SELECT product, {trim("split_part(pair, ':', 1)")} AS option, {trim("pair[strpos(pair, ':') + 1:]")} AS value,
        sum(qty)::BIGINT AS total_qty
    FROM pairs WHERE contains(pair, ':') GROUP BY ALL
)
SELECT *, total_qty / sum(total_qty) OVER (PARTITION BY product, option) AS share FROM totals"""
