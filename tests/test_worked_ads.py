"""Test ad and listing queries on small synthetic datasets against hand-calculated results."""

import pytest

from storetally import ads, ingest
from tests.records import ad, day, page, run
from tests.support import collect_sorted_tuples

ACTIONS = [
    {"action_type": action_type, "value": value}
    for action_type, value in [
        ("purchase", "1"),
        ("omni_purchase", "1.5"),
        ("add_to_cart_purchase", "1.5"),
        ("add_to_cart", "7"),
        ("initiate_checkout", "3"),
        ("PURCHASE", "100"),
        (None, "100"),
        ("purchase", "n/a"),
    ]
]


def test_weekly_ad_trend_starts_on_monday_and_groups_sunday_separately(spark, data_dir):
    saturday, sunday, monday, tuesday, wednesday = (
        f"2024-03-0{day_of_month}" for day_of_month in range(2, 7)
    )
    runs = [
        run(1, saturday, ad(40, 1, 107)),
        run(2, sunday, ad(0, 2, 50)),
        run(3, monday, ad(999)),
        run(4, monday, ad(100, 3, 250)),
        run(5, tuesday),
        run(6, wednesday, ad("n/a")),
    ]
    actual = collect_sorted_tuples(
        ads.weekly_ad_trend(spark, data_dir(daily_runs=runs))
    )
    assert [(*map(str, row[:3]), *row[3:]) for row in actual] == [
        (saturday, saturday, "2024-02-26", 40, 1, 2.67),
        (sunday, sunday, sunday, 0, 2, 0),
        (monday, monday, monday, 100, 3, 2.5),
        (tuesday, monday, monday, 100, 3, 2.5),
        (wednesday, monday, monday, 100, 3, 2.5),
        (wednesday, wednesday, monday, 0, 0, 0),
    ]


@pytest.fixture
def campaigns(data_dir):
    return data_dir(
        daily_runs=[
            run(1, "2024-03-01"),
            run(2, "2024-03-02"),
            run(3, "2024-03-02"),
            run(4, "2024-03-03"),
        ],
        ad_campaign_rows=[
            ad(
                7.5,
                value=1506,
                actions=ACTIONS,
                seq=1,
                run_id=1,
                campaign_name="a",
                impressions="10",
                clicks="2",
            ),
            ad(5000, seq=2, run_id=2, campaign_name="replaced by the rerun"),
            ad(
                1002.5,
                0,
                1524,
                seq=4,
                run_id=3,
                campaign_name="a",
                impressions="5",
                ctr="1.125",
            ),
            ad(1002.5, 2.5, 1500, seq=3, run_id=3, ctr="n/a"),
            ad(3.5, 1, 5, seq=5, run_id=3, campaign_name="A", ctr="2"),
            ad(0, 1, 5, seq=6, run_id=4, campaign_name="without spend"),
        ],
    )


def test_latest_campaigns(spark, campaigns):
    assert collect_sorted_tuples(ads.latest_campaigns(spark, campaigns)) == [
        (1, day("2024-03-02"), "", 1002.5, 1.5, "₩1,002", "2건", "₩401", "0.00%"),
        (2, day("2024-03-02"), "a", 1002.5, 1.52, "₩1,002", "—", "—", "1.12%"),
        (3, day("2024-03-02"), "A", 3.5, 1.43, "₩4", "1건", "₩4", "2.00%"),
    ]


def test_campaign_funnel_metrics_and_roas_bands(spark, campaigns):
    assert collect_sorted_tuples(ads.campaign_funnel(spark, campaigns)) == [
        ("", 1, 1002.5, 0, 0, 0, 0, 2.5, 1500, 1.5, 401, "주의"),
        ("A", 1, 3.5, 0, 0, 0, 0, 1, 5, 1.43, 4, "위험"),
        ("a", 2, 1010, 15, 2, 7, 3, 4, 3030, 3, 252, "양호"),
    ]


def test_ingests_ad_api_responses(spark, data_dir):
    full_record = ad(
        "1.5", 0, 9, actions=ACTIONS, date_start="2024-02-29", campaign_name=" a"
    )
    full_record |= {"clicks": "2.9", "impressions": "1e3"}
    responses = [
        page(1, 1, 1, {"data": [ad(1)]}, "ads"),
        page(
            2,
            1,
            1,
            {"data": [full_record, {"date_start": "2023-02-29", "ctr": "0.5"}]},
            "ads",
        ),
        page(3, 1, 1, {"error": "expired"}, "ads"),
    ]
    assert collect_sorted_tuples(
        ingest.ad_pages_ingest(spark, data_dir(api_pages=responses))
    ) == [
        (1, 1, 1, day("2024-02-29"), " a", 1.5, 0, 2, 0, 4, 7, 3, 9),
        (1, 1, 2, None, None, 0, 0, 0, 0.5, 0, 0, 0, 0),
    ]


def test_ingests_listing_api_responses(spark, data_dir):
    hat = {
        "goodsName": " hat",
        "normalPrice": 900,
        "price": 700,
        "saleRate": 22,
        "reviewCount": 3,
        "reviewScore": 4.5,
    }
    listings = [
        hat,
        hat,
        {"goodsName": None, "normalPrice": 0, "price": 700, "saleRate": 0},
        None,
    ]
    responses = [
        page(1, 1, 1, {"data": {"list": listings}}, "listing"),
        page(2, 1, 1, "<html>", "listing"),
    ]
    assert collect_sorted_tuples(
        ingest.listing_pages_ingest(spark, data_dir(api_pages=responses))
    ) == [
        (1, 1, 1, " hat", 900, 22, 3, 4.5, "-22%"),
        (1, 1, 2, " hat", 900, 22, 3, 4.5, "-22%"),
        (1, 1, 3, "", 700, 0, 0, 0, ""),
        (1, 1, 4, "", 0, 0, 0, 0, ""),
    ]
