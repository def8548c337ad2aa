"""Daily snapshots of competitors' best sellers and new products."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    explode,
    first,
    get,
    inline,
    lag,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)

from storetally.analyses import competitor_analyses
from storetally.columns import (
    collect_in_order,
    grouped,
    format_and_join,
    blank_to_null,
    null_to_blank,
    null_to_empty_array,
    null_to_zero,
    render,
    shortest_decimal,
)
from storetally.inputs import (
    claim_days,
    filter_to_latest_runs,
    filter_report_day,
    split_reruns,
    table_schema,
)
from storetally.scaling import latest_per_key
from storetally.shared_sql import PRODUCTS, REPLIES, RUNS
from storetally.storage import Warehouse, materialize

# --- Listed products --------------------------------------------------------------------------------------------------


def listed_product_columns(goods: Column) -> list[Column]:
    """Return a competitor product's normalised columns, using the selling price if the list price is null or 0."""
    prices = (nullif(goods[name], lit(0)) for name in ("normal_price", "price"))
    return [
        null_to_blank(goods["goods_name"]).alias("name"),
        coalesce(*prices, lit(0)).alias("price"),
        *(
            null_to_zero(goods[name]).alias(name)
            for name in ("sale_rate", "review_count", "review_score")
        ),
    ]


def discount_tag(sale_rate: Column) -> Column:
    """Format a discount rate like ``-15%``, or return ``''`` if there is no discount."""
    return when(sale_rate != 0, render("-{rate}%", rate=sale_rate)).otherwise("")


# --- Product lists, snapshots and rank changes ------------------------------------------------------------------------

BEST_SELLERS_KEPT = 5
NEW_PRODUCTS_KEPT = 3
SNAPSHOT_KEY = ["report_date", "brand"]
# Maps each snapshot array column to the ``product_type`` of its stored rows.
PRODUCT_TYPES = {"best_sellers": "best_seller", "new_products": "new_product"}


def competitor_lists(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per day and tracked brand with its ranked ``best_sellers`` and ``new_products``.

    Either array may be empty. Redelivered listings are deduplicated.
    """
    return competitor_lists_per_run(
        filter_to_latest_runs(listings, runs, "brand"), "report_date"
    )


def competitor_lists_per_run(
    listings: DataFrame, group_key: str = "run_id"
) -> DataFrame:
    """Like :func:`competitor_lists`, but for every run, including those superseded by a rerun."""

    def get_top_products(sort_code: str, limit: int) -> Column:
        goods = first(
            when(col("sort_code") == sort_code, F.slice("goods", 1, limit)),
            ignorenulls=True,
        )
        return transform(
            null_to_empty_array(goods),
            lambda item, i: struct(
                (i + 1).alias("rank"), *listed_product_columns(item)
            ),
        )

    return listings.groupBy(group_key, "brand").agg(
        get_top_products("POPULAR", BEST_SELLERS_KEPT).alias("best_sellers"),
        get_top_products("NEWEST", NEW_PRODUCTS_KEPT).alias("new_products"),
    )


def competitor_products(snapshots: DataFrame) -> DataFrame:
    """Explode both arrays into one row per product, with ``product_type`` set to ``best_seller`` or ``new_product``."""
    array_columns = [
        col(name).alias(product_type) for name, product_type in PRODUCT_TYPES.items()
    ]
    unpivoted = snapshots.unpivot(
        SNAPSHOT_KEY, array_columns, "product_type", "products"
    )
    return unpivoted.select(*SNAPSHOT_KEY, "product_type", inline("products"))


def collect_product_lists(products: DataFrame) -> DataFrame:
    """Collect :func:`competitor_products` rows back into ranked arrays. Each snapshot has only a few rows."""
    product = struct(*products.drop(*SNAPSHOT_KEY, "product_type").columns)
    aggregations = (
        collect_in_order(
            when(col("product_type") == product_type, product), "rank"
        ).alias(name)
        for name, product_type in PRODUCT_TYPES.items()
    )
    return products.groupBy(*SNAPSHOT_KEY).agg(*aggregations)


def has_products() -> Column:
    """Check whether a snapshot contains any products."""
    return (size("best_sellers") > 0) | (size("new_products") > 0)


def competitor_snapshot(
    snapshots: DataFrame, analyses: DataFrame, day: date | None = None
) -> DataFrame:
    """Return each brand's non-empty snapshot for ``day`` (default: its latest) with that day's analysis, if any."""
    non_empty = snapshots.filter(has_products())
    selected = materialize(
        latest_per_key(non_empty, ["brand"], "report_date")
        if day is None
        else filter_report_day(non_empty, day)
    )
    # Spark pushes the semi join below the reply parsing, so replies for other days are never parsed.
    matched_analyses = analyses.join(selected, SNAPSHOT_KEY, "left_semi")
    return selected.join(matched_analyses, SNAPSHOT_KEY, "left").select(
        "brand",
        "report_date",
        "best_sellers",
        "new_products",
        "highlight",
        "strength",
        "gap",
        "immediate_action",
    )


def best_sellers_text(products: Column | str) -> Column:
    """Format best sellers as numbered lines with prices and reviews."""

    def format_line(product: Column) -> Column:
        return render(
            "{rank}. {name} / {price}원 / 리뷰 {reviews}개 ({score}점)",
            rank=product["rank"],
            name=product["name"],
            price=grouped(product["price"]),
            reviews=grouped(product["review_count"]),
            score=shortest_decimal(product["review_score"]),
        )

    return coalesce(
        blank_to_null(format_and_join(products, format_line, "\n")), lit("데이터 없음")
    )


def new_products_text(products: Column | str) -> Column:
    """Format new products and their prices as a single line."""
    text = format_and_join(
        products,
        lambda item: render(
            "{name}({price}원)", name=item["name"], price=grouped(item["price"])
        ),
        " · ",
    )
    return coalesce(blank_to_null(text), lit("없음"))


def list_changes(snapshots: DataFrame) -> DataFrame:
    """Compare best-seller ranks with each brand's previous non-empty list, ignoring unnamed products.

    Each brand has one small array per day, so its history fits in one window partition and needs no self-join.
    """
    best_sellers = snapshots.select(
        *SNAPSHOT_KEY,
        F.filter("best_sellers", lambda product: product["name"] != "").alias("now"),
    )
    brand_window = Window.partitionBy("brand").orderBy("report_date")
    with_previous = (
        best_sellers.filter(size("now") > 0)
        .withColumns(
            {
                "before": lag("now").over(brand_window),
                "previous_date": lag("report_date").over(brand_window),
            }
        )
        .filter(col("previous_date").isNotNull())
        .withColumn("name", explode(array_union("now.name", "before.name")))
    )

    def find_product(array_column: str) -> Column:
        return get(
            array_column,
            array_position(f"{array_column}.name", col("name")).cast("int") - 1,
        )

    current = find_product("now")
    previous = find_product("before")
    movement = (
        when(previous.isNull(), "entered")
        .when(current.isNull(), "left")
        .when(current["rank"] < previous["rank"], "up")
        .when(current["rank"] > previous["rank"], "down")
        .otherwise("same")
    )
    return with_previous.select(
        *SNAPSHOT_KEY,
        "name",
        "previous_date",
        movement.alias("movement"),
        current["rank"].alias("rank"),
        previous["rank"].alias("previous_rank"),
        current["price"].alias("price"),
        previous["price"].alias("previous_price"),
    )


def replace_competitor_days(
    listings: DataFrame, runs: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite each run's day in ``competitor_products`` unless a later run is stored. An empty run clears its day."""
    products = competitor_products(competitor_lists(listings, runs))
    warehouse["competitor_products"].replace_days(
        products, claim_days(runs, "run_id", warehouse["competitor_runs"])
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def competitor_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the competitor lists from each day's first run, then overwrite the days that were rerun.

    Return the stored table: one row per day, brand and rank in the top five best sellers and three newest products.
    """
    listings = spark.read.schema(table_schema("competitor_listings")).parquet(
        f"{data_dir}/competitor_listings.parquet"
    )
    warehouse = Warehouse.temporary(spark)
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    for runs in split_reruns(daily_runs):
        replace_competitor_days(listings, runs, warehouse)
    return warehouse["competitor_products"].read()


def competitor_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's latest snapshot with that day's analysis.

    One row per brand. Missing data is not filled from other days, so an array may be empty and the analysis null.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    listings = spark.read.schema(table_schema("competitor_listings")).parquet(
        f"{data_dir}/competitor_listings.parquet"
    )
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    snapshots = competitor_lists(listings, daily_runs)
    brand_analyses = competitor_analyses(model_replies)
    return competitor_snapshot(snapshots, brand_analyses)


def competitor_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the products that enter, leave or change rank in each competitor's best sellers.

    One row per day, brand and product, with ranks and prices from the brand's current and previous snapshots.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    listings = spark.read.schema(table_schema("competitor_listings")).parquet(
        f"{data_dir}/competitor_listings.parquet"
    )
    snapshots = competitor_lists(listings, daily_runs)
    return list_changes(snapshots)


# --- DuckDB reference queries used by the tests -----------------------------------------------------------------------

RANKED_LIST = "list(struct_pack(rank, name, price, sale_rate, review_count, review_score) ORDER BY rank)"

COMPETITOR_DAY_REPLACE = f"WITH {RUNS}, {PRODUCTS} SELECT * FROM products"

COMPETITOR_LATEST_SNAPSHOT = f"""
WITH {RUNS}, {PRODUCTS}, {REPLIES}, latest AS (
    SELECT brand, report_date,
        coalesce({RANKED_LIST} FILTER (product_type = 'best_seller'), []) AS best_sellers,
        coalesce({RANKED_LIST} FILTER (product_type = 'new_product'), []) AS new_products
    FROM products GROUP BY brand, report_date QUALIFY report_date = max(report_date) OVER (PARTITION BY brand)
)
SELECT latest.*, highlight, strength, gap, immediate_action
FROM latest LEFT JOIN competitor_analyses USING (brand, report_date)"""

COMPETITOR_LIST_CHANGES = f"""
WITH {RUNS}, {PRODUCTS}, best AS (
    SELECT report_date, brand, name, min(rank) AS rank, arg_min(price, rank) AS price
    FROM products WHERE product_type = 'best_seller' AND name <> '' GROUP BY report_date, brand, name
), steps AS (
    SELECT report_date, brand, lag(report_date) OVER (PARTITION BY brand ORDER BY report_date) AS previous_date
    FROM best GROUP BY report_date, brand QUALIFY previous_date IS NOT NULL
), later AS (
    SELECT * FROM steps JOIN best USING (report_date, brand)
), earlier AS (
    SELECT steps.*, name, rank AS previous_rank, price AS previous_price
    FROM steps JOIN best ON best.brand = steps.brand AND best.report_date = previous_date
)
SELECT report_date, brand, name, previous_date,
    CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
        ELSE ['up', 'same', 'down'][sign(rank - previous_rank) + 2] END AS movement,
    rank, previous_rank, price, previous_price
FROM later FULL JOIN earlier USING (report_date, brand, previous_date, name)"""
