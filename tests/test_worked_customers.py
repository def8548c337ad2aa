"""Test customer queries on a few synthetic orders against hand-calculated results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storetally import customer_analytics, customers
from storetally.scaling import collect_ordered_lists
from tests.records import ad, at, day, make_order, run
from tests.support import collect_sorted_tuples

NEW_YEAR_EPOCH_SECONDS = int(at("2024-12-31 15:00").timestamp())


@pytest.fixture
def folder(data_dir):
    return data_dir(
        shop_orders=[
            {
                **make_order(3, 99_999, call="1", name="b"),
                "order_time": NEW_YEAR_EPOCH_SECONDS - 1,
            },
            {
                **make_order(1, 1, call=" 1"),
                "order_time": NEW_YEAR_EPOCH_SECONDS,
                "order_no": None,
            },
            make_order(2, 100_000, "2024-12-01", call="2", name="B"),
            make_order(4, 50_000, "2025-01-01", call="3", no="again"),
            make_order(5, 50_000, "2025-01-01", call="3", no="again"),
            make_order(6, 400_000, None, email="e", name="b"),
            make_order(7, 7, "2025-01-01", call="4"),
            make_order(8, 5, "2025-01-01", call="2", paid_at=0),
            make_order(9, 5, "2025-01-01", name="without a key"),
        ],
        daily_runs=[
            run(1, "2025-01-01", ad(99)),
            run(2, "2025-01-01", ad(5)),
            run(3, "2025-01-02", ad(8)),
            run(4, "2024-12-31"),
        ],
    )


def test_customer_tier_migration(spark, folder):
    assert collect_sorted_tuples(
        customer_analytics.customer_tier_migration(spark, folder)
    ) == [
        ("10-20만원", "10-20만원", 1, 0),
        ("10만원미만", "10-20만원", 1, 1),
        ("new", "10-20만원", 1, 100_000),
        ("new", "10만원미만", 1, 7),
        ("new", "40만원이상", 1, 400_000),
    ]


def test_customer_cohort_retention(spark, folder):
    assert collect_sorted_tuples(
        customer_analytics.customer_cohort_retention(spark, folder)
    ) == [
        ("2024-12", 0, 2, 2, 2, 199_999, 1.0),
        ("2024-12", 1, 2, 1, 1, 1, 0.5),
        ("2025-01", 0, 2, 2, 3, 100_007, 1.0),
    ]


def test_customer_acquisition_cost(spark, folder):
    assert collect_sorted_tuples(
        customer_analytics.customer_acquisition_cost(spark, folder)
    ) == [
        (day("2024-12-31"), 0, 1, 0, 99_999, 0, 0),
        (day("2025-01-01"), 5, 2, 1, 100_007, 1, 2),
        (day("2025-01-02"), 8, 0, 0, 0, 0, 0),
    ]


def test_customer_sorted_views(spark, folder):
    assert collect_sorted_tuples(customers.customer_sorted_views(spark, folder)) == [
        ("1", "b", 100_000, 2, day("2025-01-01"), 1, 1, 5),
        ("2", "B", 100_000, 1, day("2024-12-01"), 4, 4, 3),
        ("3", "", 100_000, 2, day("2025-01-01"), 2, 2, 1),
        ("4", "", 7, 1, day("2025-01-01"), 5, 3, 2),
        ("e", "b", 400_000, 1, None, 3, 5, 4),
    ]


def test_order_sequence_follows_ingestion_order(spark, folder):
    assert collect_sorted_tuples(customers.customer_order_sequence(spark, folder)) == [
        ("1", 1, "", day("2025-01-01"), 1),
        ("1", 2, "o3", day("2024-12-31"), 99_999),
        ("2", 1, "o2", day("2024-12-01"), 100_000),
        ("3", 1, "again", day("2025-01-01"), 50_000),
        ("3", 2, "again", day("2025-01-01"), 50_000),
        ("4", 1, "o7", day("2025-01-01"), 7),
        ("e", 1, "o6", None, 400_000),
    ]


def test_chunked_sort_returns_complete_ordered_lists(spark):
    df = (
        spark.range(-500, 500)
        .withColumn("key", (col("id") % 3 == 0).cast("int"))
        .orderBy(F.hash("id"))
    )
    lists_df = collect_ordered_lists(
        df, "key", -col("id"), "id", "entries", {"size": lit(1)}
    )
    expected = [[-n for n in range(-500, 500) if (n % 3 == 0) == key] for key in (0, 1)]
    assert collect_sorted_tuples(lists_df) == [
        (key, len(entries), entries) for key, entries in enumerate(expected)
    ]
