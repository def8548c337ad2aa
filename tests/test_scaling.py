"""Tests that the scaling helpers return exact results and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    md5,
    nullif,
    spark_partition_id,
    when,
)

from storetally import customers, daily, orders, products
from storetally.inputs import table_schema
from storetally.markup import paginate
from storetally.scaling import (
    connected_components,
    first_per_key,
    join_lookup,
    latest_per_key,
    add_row_numbers,
    top_n_per_group,
    top_n_rows,
    with_column_evaluated_once,
)
from tests.records import run
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 60,000 rows, a third of which have key 0."""
    return spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.select("*", spark_partition_id().alias("task")).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("frequency", [None, "count"])
def test_non_broadcast_lookup_join_distributes_hot_key(skewed, as_if_large, frequency):
    counts_df = skewed.groupBy("key").count()
    joined_df = join_lookup(skewed, counts_df, ["key"], "id", frequency=frequency)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(counts_df, "key")
    )
    assert (
        largest_task_share(joined_df)
        < 0.25
        < largest_task_share(skewed.join(counts_df, "key"))
    )


def test_null_join_keys_are_distributed_across_partitions(skewed, as_if_large):
    facts_df = skewed.withColumn("key", nullif("key", lit(0)))
    joined_df = join_lookup(
        facts_df, skewed.groupBy("key").count(), ["key"], "id", "left"
    )
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, as_if_large, how):
    facts_df = rows(
        "id: int, key: string", *enumerate(["hot", "unknown", None] * 1_000 + ["rare"])
    )
    lookup_df = rows("key: string, label: int", ("hot", 1), ("rare", 2), ("unused", 3))
    assert collect_sorted_tuples(
        join_lookup(facts_df, lookup_df, ["key"], "id", how)
    ) == collect_sorted_tuples(facts_df.join(lookup_df, "key", how))


def test_row_numbers_are_consecutive_across_range_partitions(skewed, as_if_large):
    expected = sorted(collect_sorted_tuples(skewed), key=lambda row: (-row[1], row[0]))
    numbered_df = add_row_numbers(skewed, [desc("key"), "id"])
    assert collect_sorted_tuples(numbered_df, "rank", "id", "key") == [
        (rank, *row) for rank, row in enumerate(expected, 1)
    ]
    assert largest_task_share(numbered_df) < 0.25


def test_row_numbers_restart_for_each_group(skewed, as_if_large):
    numbered_df = add_row_numbers(skewed, ["id"], within=["key"])
    assert all(
        rank == (1 if key else row_id // 3 + 1)
        for row_id, key, rank in numbered_df.collect()
    )


def test_pagination_distributes_long_document_across_tasks(skewed, as_if_large):
    entries_df = skewed.select(
        (col("id") < 0).alias("day"), (col("id") + 1).alias("rank")
    )
    heading_df = entries_df.filter(col("rank") == 1)
    sections = {
        "heading": (heading_df, lit("title")),
        "body": (entries_df, col("rank").cast("string")),
    }
    pages_df = paginate(sections, "day", 100)
    first_pages_df = pages_df.filter(col("page") <= 2)
    assert collect_sorted_tuples(first_pages_df, "page", "heading_html", "body") == [
        (1, "title", 100),
        (2, None, 100),
    ]
    assert largest_task_share(pages_df) < 0.25


def test_top_n_limit_is_applied_before_shuffle(skewed):
    top_n_df = top_n_per_group(skewed, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_n_df)
    assert collect_sorted_tuples(top_n_df.filter(col("key") == 0)) == [
        (0, 1, 59_997),
        (0, 2, 59_994),
    ]
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_n_rows(skewed, [desc("key"), "id"], 2)
    )


def test_deduplication_preserves_null_keys_and_values(rows):
    versions_df = rows(
        "key: string, seq: int, value: string",
        ("a", 1, "x"),
        ("a", 2, None),
        (None, 3, None),
        (None, 4, "y"),
    )
    assert collect_sorted_tuples(latest_per_key(versions_df, ["key"], "seq")) == [
        (None, 4, "y"),
        ("a", 2, None),
    ]
    assert collect_sorted_tuples(first_per_key(versions_df, ["key"], "seq")) == [
        (None, 3, None),
        ("a", 1, "x"),
    ]


def test_expensive_expression_is_not_inlined_into_filters(skewed):
    filtered_df = with_column_evaluated_once(
        skewed, "digest", md5(col("id").cast("string"))
    ).filter(col("digest") > "8")
    assert get_physical_plan(filtered_df).count("md5(") == 1


def test_connected_components_handles_chain_star_and_cycle_graphs(rows):
    chain = list(range(1_000, 3_000))
    shuffled_chain = random.Random(0).sample(range(5_000, 5_300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled_chain, shuffled_chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
    ]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]

    components_df = (
        connected_components(rows("a: bigint, b: bigint", *edges))
        .groupBy("component")
        .agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == [
        [1, 2, 3],
        [*range(400, 600)],
        chain,
        sorted(shuffled_chain),
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, rows, sample_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")

    def get_read_schema(df) -> str:
        return get_physical_plan(df).partition("ReadSchema")[2]

    assert "name" not in get_read_schema(customers.customer_kpis(spark, sample_dir))
    assert "prod_name" not in get_read_schema(
        orders.order_status_summary(spark, sample_dir)
    )

    shop_orders_df = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{sample_dir}/shop_orders.parquet"
    )
    daily_orders_df = daily.day_orders_for(
        rows("daily_runs", run(1, "2024-01-02")), shop_orders_df
    )
    assert "GreaterThanOrEqual(order_time,1704067200)" in get_physical_plan(
        daily_orders_df
    )
    stored_sales_df = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{sample_dir}/stored_sales.parquet"
    )
    top_products_df = products.top_products(stored_sales_df, year=2024)
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in get_physical_plan(
        top_products_df
    )
