"""Tests that the linked dashboard pages cover the full customer table. All customers are synthetic."""

import html
import re
from collections.abc import Iterator, Mapping
from pathlib import Path

from storetally.customers import (
    customer_summary,
    dashboard_documents,
    purchases,
    write_dashboard,
)
from tests.records import make_order
from tests.support import collect_sorted_tuples


def parse_table_rows(document: str) -> list[list[str]]:
    rows = (
        re.findall("(?s)<td>(.*?)</td>", row)
        for row in re.findall("(?s)<tr>(.*?)</tr>", document)
    )
    return [[html.unescape(cell) for cell in row] for row in rows if row]


def iter_paginated_rows(
    documents: Mapping[str, str], file_name: str
) -> Iterator[list[str]]:
    """Yield the table rows of the given page and all subsequent pages by following next-page links."""
    yield from parse_table_rows(documents[file_name])
    for next_page in re.findall('href="([^"]*)">다음', documents[file_name]):
        yield from iter_paginated_rows(documents, next_page)


def test_each_tier_lists_all_its_customers_sorted_across_pages(rows, as_if_large):
    edge_case_orders = [
        make_order(100, 5, None, email="<b>@example.com", name='"</td>"\n&'),
        make_order(101, 5, member_code="m"),
    ]
    regular_orders = [
        make_order(seq, 9_000 * (seq % 7 + 1), call=str(seq * seq % 23))
        for seq in range(40)
    ]
    customers = customer_summary(
        purchases(rows("shop_orders", *regular_orders, *edge_case_orders))
    )
    documents = dict(
        collect_sorted_tuples(
            dashboard_documents(customers, entries_per_page=2), "file_name", "document"
        )
    )

    expected = {}
    for metric_col, tier_col in (
        ("total_amount", "amount_tier"),
        ("order_count", "count_tier"),
    ):
        for row in sorted(
            customers.collect(),
            key=lambda row: (-row[metric_col], -row.total_amount, row.cust_key),
        ):
            tier_rows = expected.setdefault(row[tier_col], [])
            totals = f"₩{row.total_amount:,}", f"{row.order_count}회"
            dates = (str(day or "-") for day in (row.first_order, row.last_order))
            tier_rows.append(
                [
                    str(len(tier_rows) + 1),
                    row.name,
                    row.phone or "-",
                    row.email,
                    *totals,
                    *dates,
                ]
            )

    links = re.findall('href="([^"]*)">(.*?)<', documents["index.html"])
    assert {
        tier: list(iter_paginated_rows(documents, file_name))
        for file_name, tier in links
    } == expected
    assert len(documents) == 1 + sum(
        (len(tier_rows) + 1) // 2 for tier_rows in expected.values()
    )
    assert parse_table_rows(documents["index.html"])[0][0] == "14명"


def test_empty_customer_table_writes_only_overview_page(spark, rows, tmp_path):
    write_dashboard(customer_summary(purchases(rows("shop_orders"))), tmp_path)
    (overview_path,) = Path(tmp_path, "dashboard").glob("*.html")
    document = overview_path.read_text("utf-8")
    assert (
        overview_path.name == "index.html"
        and "href" not in document
        and len(parse_table_rows(document)) == 11
    )
