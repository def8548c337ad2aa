"""Test that keyword trends from the product name index and bitmaps match a full scan of the order lines."""

from random import Random

from storetally.product_index import ProductIndex, keyword_trends
from storetally.products import monthly_trend
from storetally.sales import overwrite_product_sales, read_product_sales, refresh_sales
from storetally.sales_summaries import period_leaders, refresh_summaries
from tests.records import item, line, make_oms_order
from tests.support import collect_sorted_tuples

WORDS = [
    "린넨",
    "셔츠",
    "Denim",
    "denim",
    "50%",
    "a_b",
    "a\\b",
    "x.y",
    "🔥",
    "two\nlines",
]
KEYWORDS = [
    "",
    "%",
    "_",
    "______",
    "DENIM",
    "린넨%셔츠",
    "m d",
    "a_b",
    "a\\b",
    "\\",
    "x.y",
    "x.",
    "o_l",
    "_🔥_",
    "denims",
]


def test_keyword_trends_match_full_scan_before_and_after_refresh(
    rows, warehouse, as_if_large
):
    rng = Random(1)
    names = [" ".join(rng.choices(WORDS, k=rng.randrange(4))) for _ in range(300)]
    order_dates = ["2024-03-01", "2024-03-31", "2025-02-01", None]
    order_numbers = [None, "", *map(str, range(150))]
    lines = [
        line(
            rng.choice(order_numbers), name, rng.randint(-1, 3), rng.choice(order_dates)
        )
        for name in names * 3
    ]
    keywords_df = rows("keyword: string", *zip([*KEYWORDS, "DENIM", None]))

    def refresh_and_verify_index() -> ProductIndex:
        refresh_summaries(warehouse)
        index = ProductIndex.renew(warehouse, split_products=20)
        trends_df = keyword_trends(
            warehouse["sales_summaries"].read(), index, keywords_df
        ).drop("total_revenue")
        assert collect_sorted_tuples(trends_df) == collect_sorted_tuples(
            monthly_trend(read_product_sales(warehouse), KEYWORDS)
        )
        return index

    overwrite_product_sales(rows("stored_sales", *lines), warehouse)
    assert (
        refresh_and_verify_index().entries.inputFiles()
        == ProductIndex.renew(warehouse).entries.inputFiles()
    )
    refresh_sales(
        rows(
            "oms_orders",
            make_oms_order(1, "new", item("Denims"), item("린넨 오버 셔츠")),
        ),
        warehouse,
    )
    refresh_and_verify_index()


def test_period_leaders_break_ties_by_name_and_count_distinct_orders(rows, warehouse):
    lines = [
        line("1", "tee", 2),
        line("1", "cap", 3),
        line("2", "tee"),
        line("3", "hat"),
    ]
    overwrite_product_sales(
        rows("stored_sales", *lines, line(None, "hat", 1, "2025-01-01")), warehouse
    )
    refresh_summaries(warehouse)
    leaders_df = period_leaders(warehouse["sales_summaries"].read(), limit=2).filter(
        "period IN ('all', '2025')"
    )
    assert collect_sorted_tuples(
        leaders_df, "period", "rank", "product", "period_orders", "order_share"
    ) == [
        ("2025", 1, "hat", 0, None),
        ("all", 1, "cap", 3, 1 / 3),
        ("all", 2, "tee", 3, 2 / 3),
    ]
