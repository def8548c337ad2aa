"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import pytest

from storetally.customer_analytics import (
    PERCENTS,
    approx_distinct_buyers,
    approx_spend_quantiles,
    buyers_by_period,
    monthly_buyer_summaries,
)
from storetally.products import best_sellers, running_product_totals
from tests.records import line
from tests.shop import ShopDataset
from tests.support import collect_sorted_tuples


def test_approx_distinct_buyers_is_within_tolerance_on_sample_data(spark, sample_dir):
    purchases_by_period = defaultdict(list)
    for row in (
        ShopDataset(spark, sample_dir).purchases.dropna(subset=["order_date"]).collect()
    ):
        for period in (f"{row.order_date:%Y-%m}", f"{row.order_date:%Y}", "all"):
            purchases_by_period[period].append(row)

    estimates = approx_distinct_buyers(spark, sample_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(purchases_by_period)
    for period, order_count, revenue, buyer_estimate in estimates:
        assert (order_count, revenue) == (
            len(purchases_by_period[period]),
            sum(row.amount for row in purchases_by_period[period]),
        )
        assert buyer_estimate == pytest.approx(
            len({row.cust_key for row in purchases_by_period[period]}), rel=0.02, abs=1
        )


def test_buyers_are_counted_once_across_months(spark):
    purchases_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS cust_key",
        "1L AS amount",
        "make_date(2024, int(id / 50000) + 1, 1) AS order_date",
    )
    estimates = dict(
        collect_sorted_tuples(
            buyers_by_period(monthly_buyer_summaries(purchases_df)),
            "period",
            "buyer_estimate",
        )
    )
    assert (estimates["2024-01"], estimates["all"]) == pytest.approx(
        (50_000, 200_000), rel=0.02
    )


def test_spend_quantiles_are_observed_values_within_rank_error(spark, sample_dir):
    totals_by_segment = defaultdict(list)
    for total, tier in collect_sorted_tuples(
        ShopDataset(spark, sample_dir).customers, "total_amount", "count_tier"
    ):
        totals_by_segment["all"].append(total)
        totals_by_segment[tier].append(total)

    quantiles = approx_spend_quantiles(spark, sample_dir).collect()
    assert len(quantiles) == len(totals_by_segment) * len(PERCENTS)
    for segment, percentile, segment_size, amount in quantiles:
        ranks = [
            rank
            for rank, total in enumerate(totals_by_segment[segment], 1)
            if total == amount
        ]
        assert segment_size == len(totals_by_segment[segment])
        assert (
            min(abs(rank - segment_size * percentile / 100) for rank in ranks)
            <= 0.001 * segment_size + 1
        )


def test_order_estimates_count_empty_order_numbers_and_ignore_nulls(spark, rows):
    small_df = rows(
        "stored_sales",
        line("", "tee"),
        line("", "tee"),
        line("1", "tee"),
        line(None, "cap", -2, None),
    )
    actual = collect_sorted_tuples(
        running_product_totals(small_df), "product", "total_qty", "order_estimate"
    )
    assert actual == [("cap", -2, 0), ("tee", 3, 2)]

    large_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS order_no",
        "'tee' AS product",
        "1L AS qty",
        "1L AS price",
        "date'2024-01-01' AS order_date",
    )
    assert running_product_totals(large_df).first().order_estimate == pytest.approx(
        100_000, rel=0.06
    )


@pytest.mark.parametrize(
    "arrange",
    [list, reversed, lambda lines: random.Random(0).sample(lines, len(lines))],
)
def test_best_sellers_stay_within_error_bounds_for_any_row_order(
    rows, configure, arrange
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    units_by_product = Counter(
        {
            "exactly 1%": 300,
            "large": 5_000,
            "just under half": 149,
            **{f"tail {n}": 1 for n in range(24_551)},
        }
    )
    lines = [line("1", product) for product in units_by_product.elements()]
    lines += [
        line("1", "", 7, "2023-01-01"),
        line("1", "returned", -9_000),
        line("1", "undated", 9_000, None),
    ]

    actual = collect_sorted_tuples(
        best_sellers(rows("stored_sales", *arrange(lines)).coalesce(2))
    )
    assert [(year, product, total) for year, product, _, total in actual] == [
        (2023, "", 7),
        (2024, "exactly 1%", 30_000),
        (2024, "large", 30_000),
    ]
    assert all(
        0 <= units_by_product[product] - estimate <= total / 400
        for _, product, estimate, total in actual[1:]
    )
