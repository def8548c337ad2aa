"""Bulk substring search on customer name, email and phone using a persisted n-gram index.

Customers are ranked by spend. The index selects candidates for each search, which are then checked for a match.
"""

from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    left,
    lit,
    lower,
    min_by,
    right,
)

from storetally.columns import strip
from storetally.customers import customer_summary, purchases, rank_customers
from storetally.gram_index import SPLIT_ENTRIES, GramIndex
from storetally.inputs import table_schema
from storetally.shared_sql import CUSTOMERS, trim
from storetally.storage import Warehouse, materialize


def searchable_fields() -> list[Column]:
    """Return the customer columns to match against a lowercased search term."""
    return [lower("name"), lower("email"), col("phone")]


class CustomerIndex(GramIndex):
    """N-gram index over the :func:`searchable_fields` of customers ranked by spend."""

    TABLE = "customer_index"

    @classmethod
    def build(
        cls,
        customers: DataFrame,
        warehouse: Warehouse,
        split_customers: int = SPLIT_ENTRIES,
    ) -> Self:
        """Build the index from a materialized customer table, overwriting any existing index."""
        return cls.write(
            rank_customers(customers), searchable_fields(), warehouse, split_customers
        )

    def matches(self, searches: DataFrame) -> DataFrame:
        """Return one row per distinct ``search_text`` and matching customer, with the customer's spend ``rank``.

        Terms match as literal, case-insensitive substrings of a single field. Null and empty terms are ignored.
        """
        candidates = self.candidates(
            _distinct_texts(searches), array(lower("search_text"))
        )
        is_match = reduce(
            or_, (field.contains(lower("search_text")) for field in searchable_fields())
        )
        return candidates.filter(is_match).select("search_text", *self.entries.columns)

    def totals(self, searches: DataFrame) -> DataFrame:
        """Return the match count (``hits``), total spend and top spender for each distinct ``search_text``."""
        search_terms = materialize(_distinct_texts(searches))
        grouped_matches = self.matches(search_terms).groupBy("search_text")
        match_totals = grouped_matches.agg(
            count("*").alias("hits"),
            F.sum("total_amount").alias("total_amount"),
            min_by("cust_key", "rank").alias("top_cust_key"),
        )
        return search_terms.join(match_totals, "search_text", "left").fillna(0)


def _distinct_texts(searches: DataFrame) -> DataFrame:
    return searches.select("search_text").filter(col("search_text") != "").distinct()


# --- Named queries ----------------------------------------------------------------------------------------------------


def recipient_searches(orders: DataFrame) -> DataFrame:
    """Generate the search terms staff use for parcel recipients: full name, family name and last four phone digits."""
    name = strip("receiver_name")
    phone = strip("receiver_phone")
    search_terms = array(name, left(name, lit(1)), right(phone, lit(4)))
    return orders.select(explode(search_terms).alias("search_text"))


def customer_bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer index and look up all parcel recipients' names and phone suffixes in bulk.

    One row per search term, including unmatched terms, with the match count, total spend and top spender.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    oms_orders = spark.read.schema(table_schema("oms_orders")).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    index = CustomerIndex.build(
        materialize(customer_summary(purchases(shop_orders))),
        Warehouse.temporary(spark),
    )
    return index.totals(recipient_searches(oms_orders))


# --- DuckDB reference query used by the tests -------------------------------------------------------------------------

CUSTOMER_BULK_LOOKUP = f"""
WITH {CUSTOMERS}, searches AS (
    SELECT DISTINCT unnest([receiver, left(receiver, 1), right(receiver_call, 4)]) AS search_text
    FROM (SELECT {trim("receiver_name")} AS receiver, {trim("receiver_phone")} AS receiver_call FROM oms_orders)
)
SELECT search_text, count(cust_key) AS hits, coalesce(sum(total_amount), 0)::BIGINT AS total_amount,
    first(cust_key ORDER BY total_amount DESC, cust_key) AS top_cust_key
FROM (SELECT *, lower(search_text) AS text FROM searches WHERE search_text <> '')
LEFT JOIN (SELECT * REPLACE (lower(name) AS name, lower(email) AS email) FROM customers)
    ON contains(name, text) OR contains(email, text) OR contains(phone, text)
GROUP BY search_text"""
