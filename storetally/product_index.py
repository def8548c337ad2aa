"""Compute monthly sales for a table of product keywords without scanning order lines.

Keywords are matched to products through a persisted n-gram index of product names. The products' bitmaps in the sales
summaries are then unioned, so an order with two matching products is counted once. The query plan does not depend on
the number of keywords.
"""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    explode,
    isnotnull,
    like,
    lit,
    lower,
    replace,
    size,
    split,
    when,
)

from storetally.columns import WHITE_SPACE, year_month
from storetally.gram_index import SPLIT_ENTRIES, GramIndex
from storetally.inputs import table_schema
from storetally.sales import overwrite_product_sales
from storetally.sales_summaries import (
    roll_up_by_month,
    refresh_summaries,
    aggregate_summary_totals,
)
from storetally.scaling import join_lookup, add_row_numbers
from storetally.storage import Warehouse, materialize

WILDCARD = "[%_]"


def split_on_wildcards(keyword: Column) -> Column:
    """Split a keyword on wildcards into lowercase literal fragments, returning ``['']`` if there are none."""
    fragments = array_remove(split(lower(keyword), WILDCARD), "")
    return when(size(fragments) > 0, fragments).otherwise(array(lit("")))


def has_keyword(product: Column, keyword: Column) -> Column:
    """Check if the name contains the keyword, ignoring case. ``%`` matches any text and ``_`` any single character."""
    name_lower = lower(product)
    keyword_lower = lower(keyword)
    pattern = concat(lit("%"), replace(keyword_lower, lit("\\"), lit("\\\\")), lit("%"))
    # A non-literal LIKE pattern is compiled for every row, so use contains for keywords without wildcards.
    return when(keyword.rlike(WILDCARD), like(name_lower, pattern)).otherwise(
        name_lower.contains(keyword_lower)
    )


class ProductIndex(GramIndex):
    """N-gram index of distinct product names, numbered in sort order so that similar names share bitmap words."""

    TABLE = "product_index"
    # The empty n-gram matches every name, which supports wildcard-only keywords.
    SHORTEST_GRAM = 0

    @classmethod
    def renew(cls, warehouse: Warehouse, split_products: int = SPLIT_ENTRIES) -> Self:
        """Return the index of the products in ``sales_summaries``, rebuilding it only if a name is not yet indexed."""
        names = materialize(
            warehouse["sales_summaries"].read().select("product").dropna().distinct()
        )
        if warehouse[cls.TABLE].exists():
            index = cls.stored(warehouse)
            if names.join(index.entries, "product", "left_anti").isEmpty():
                return index
        return cls.write(
            add_row_numbers(names, ["product"]),
            [lower("product")],
            warehouse,
            split_products,
        )

    def matches(self, keywords: DataFrame) -> DataFrame:
        """Return distinct matching ``keyword``, ``product`` pairs. ``''`` matches all products; null matches none."""
        keyword = col("keyword")
        candidates = self.candidates(
            keywords.select(keyword).dropna().distinct(), split_on_wildcards(keyword)
        )
        return candidates.filter(has_keyword(col("product"), keyword)).select(
            keyword, "product"
        )


def keyword_trends(
    summaries: DataFrame, index: ProductIndex, keywords: DataFrame
) -> DataFrame:
    """Aggregate quantity, revenue and exact distinct order count for each ``keyword`` and month with matching lines.

    Undated lines have a null ``yearmonth``. To limit skew, a best seller's join is split across tasks by bitmap word.
    """
    matches = materialize(index.matches(keywords))
    monthly_summaries = materialize(
        roll_up_by_month(summaries.filter(isnotnull("product")))
    )
    keyword_summaries = join_lookup(monthly_summaries, matches, ["product"], "word")
    return aggregate_summary_totals(
        keyword_summaries.withColumn("yearmonth", year_month("month")),
        "keyword",
        "yearmonth",
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def extract_name_keywords(products: DataFrame) -> DataFrame:
    """Tokenize product names into one ``keyword`` row per token, such as a material, cut, garment, tag or code."""
    tokens = products.select(
        explode(split(lower("product"), rf"[{WHITE_SPACE}\[\]]+")).alias("keyword")
    )
    return tokens.filter(col("keyword") != "")


def keyword_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales for every keyword in the product names, to show trends in materials and cuts.

    Keywords also match as substrings of longer words. One row per keyword and month.
    """
    warehouse = Warehouse.temporary(spark)
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    overwrite_product_sales(stored_sales, warehouse)
    refresh_summaries(warehouse)
    index = ProductIndex.renew(warehouse)
    return keyword_trends(
        warehouse["sales_summaries"].read(), index, extract_name_keywords(index.entries)
    )


# --- DuckDB reference query that the tests compare against ------------------------------------------------------------

KEYWORD_SALES_TRENDS = r"""
WITH names AS (SELECT DISTINCT product FROM stored_sales), keywords AS (
    SELECT DISTINCT unnest(regexp_split_to_array(lower(product), '[\t-\r\x85\pZ\[\]]+')) AS keyword FROM names
), matches AS MATERIALIZED (
    SELECT keyword, product FROM keywords JOIN names ON lower(product) LIKE '%' || keyword || '%' WHERE keyword <> ''
)
SELECT keyword, strftime(order_date, '%Y-%m') AS yearmonth, sum(qty)::BIGINT AS total_qty,
    sum(qty * price)::BIGINT AS total_revenue, count(DISTINCT order_no) AS order_count
FROM stored_sales JOIN matches USING (product) GROUP BY ALL"""
