"""Test product rankings and co-purchase analysis."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from storetally import products
from storetally.products import find_co_purchases
from storetally.storage import materialize
from tests.records import line
from tests.support import collect_sorted_tuples


@pytest.fixture
def sales(rows):
    return rows(
        "stored_sales",
        line("1", "coat", 1, "2023-12-31"),
        line("1", "coat", 2, "2024-01-01"),
        line("", "coat", 4, "2024-12-31"),
        line(None, "tee", 8, "2024-06-01"),
        line("2", "tee", -8, "2024-06-02"),
        line("2", "cap", 16, None),
    )


@pytest.mark.parametrize(
    "year, season, expected",
    [
        (2024, "winter", [(1, "coat", 6, 2)]),
        (None, "겨울", [(1, "coat", 7, 2)]),
        (2024, "monsoon", [(1, "coat", 6, 2), (2, "tee", 0, 1)]),
        (None, None, [(1, "cap", 16, 1), (2, "coat", 7, 2), (3, "tee", 0, 1)]),
    ],
)
def test_best_sellers_by_period(sales, year, season, expected):
    actual = collect_sorted_tuples(
        products.top_products(sales, 3, year, season),
        "rank",
        "product",
        "total_qty",
        "order_count",
    )
    assert actual == expected


def test_order_spanning_years_is_counted_once_in_rollup(sales):
    periods_df = products.with_period_orders(
        products.period_best_sellers(sales, 1), sales
    )
    periods_df = periods_df.filter(col("season") == "winter")
    assert collect_sorted_tuples(periods_df, "year", "order_count") == [
        ("2023", 1),
        ("2024", 2),
        ("all", 2),
    ]


def test_monthly_pivot_distinguishes_net_zero_from_no_sales(sales):
    pivoted = collect_sorted_tuples(
        products.pivot_monthly_units(sales), "year", "m05", "m06", "total_qty"
    )
    assert pivoted == [(2023, None, None, 1), (2024, None, 0, 6)]


def brute_force_companions(baskets: list[set[str]], limit: int) -> list[tuple]:
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    order_counts = Counter(product for basket in baskets for product in basket)
    return sorted(
        (
            product,
            rank,
            companion,
            -negated_count,
            order_counts[product],
            -negated_count / order_counts[product],
        )
        for product in order_counts
        for rank, (negated_count, companion) in enumerate(
            sorted((-n, b) for (a, b), n in pair_counts.items() if a == product)[
                :limit
            ],
            1,
        )
    )


@pytest.mark.parametrize("bulk_above", [1, 6, 1_000])
def test_co_purchases_match_brute_force_for_any_bulk_threshold(rows, bulk_above):
    rng = random.Random(3)
    catalog = [f"p{i:02d}" for i in range(60)]
    baskets = [
        set(rng.sample(catalog, size)) for size in [50, 40, 30, 7, 6, *[1, 2, 3] * 12]
    ] + [{"alone"}]
    lines = [
        line(f"o{i}", product) for i, basket in enumerate(baskets) for product in basket
    ]
    ignored_lines = [
        line(order_no, product) for order_no in (None, "") for product in catalog
    ] + [line("o1", "")]

    co_purchases_df = find_co_purchases(
        rows("stored_sales", *lines, *lines[:30], *ignored_lines), 3, bulk_above
    )
    assert collect_sorted_tuples(co_purchases_df) == brute_force_companions(baskets, 3)


def test_large_order_avoids_pair_explosion(spark, as_if_large):
    lines_df = spark.range(100_000).select(
        lit("giant").alias("order_no"), format_string("p%06d", "id").alias("product")
    )
    companion_counts_df = find_co_purchases(lines_df, 2).groupBy("companion").count()
    assert collect_sorted_tuples(companion_counts_df) == [
        ("p000000", 99_999),
        ("p000001", 99_999),
        ("p000002", 2),
    ]


def test_intermediate_rows_scale_linearly_for_overlapping_bulk_orders(
    spark, monkeypatch
):
    row_counts = []
    original_best_in_tiles = products._best_in_tiles

    def materialize_and_count(rows):
        rows = materialize(rows)
        row_counts[-1] += rows.count()
        return rows

    monkeypatch.setattr(products, "materialize", materialize_and_count)
    monkeypatch.setattr(
        products,
        "_best_in_tiles",
        lambda *args: materialize_and_count(original_best_in_tiles(*args)),
    )
    for catalog_size in (1_000, 2_000):
        row_counts.append(0)
        sampled_df = spark.range(16 * catalog_size).filter(F.hash("id") > 0)
        find_co_purchases(
            sampled_df.selectExpr(
                "string(id % 16) AS order_no", "string(id div 16) AS product"
            )
        )
    assert row_counts[1] < 2.2 * row_counts[0]
