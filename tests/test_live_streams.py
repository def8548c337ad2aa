"""Test retractions, day closing and two-stream jobs across micro-batches and crash recovery."""

from contextlib import contextmanager
from datetime import timedelta
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from storetally import streaming
from storetally.customers import CUSTOMER_CORRECTIONS_MERGE
from storetally.daily import RECONCILED_FEEDS, day_orders, reconcile_feeds
from storetally.day_closing import (
    DAY_FIGURES,
    allowance_outcomes,
    with_closing_times,
    read_daily_totals,
    read_restatements,
)
from storetally.inputs import stream_files, table_schema
from storetally.live_customers import (
    PURCHASE,
    customers_as_of,
    daily_ledger_entries,
    daily_tier_changes,
    read_live_customers,
    detect_tier_changes,
    apply_ledger_entries,
)
from storetally.rerun_alerts import (
    UNREPORTED_ORDER_DAYS,
    get_order_arrivals,
    find_overdue_orders,
    read_days_to_rerun,
)
from storetally.storage import BatchedTable, VersionLog
from tests.records import ad, day, make_order, run
from tests.shop import ShopDataset
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_tuples,
)


@pytest.fixture
def land(spark, tmp_path, configure):
    """Provide a helper that writes records or an Arrow table to a new feed file and returns the feed as a stream."""
    configure("spark.sql.shuffle.partitions", "2")
    file_ids = count()

    def append_to_feed(name, records):
        (tmp_path / name).mkdir(exist_ok=True)
        if len(records):
            table = (
                make_arrow_table(name, records)
                if isinstance(records, list)
                else records
            )
            pq.write_table(table, tmp_path / name / f"{next(file_ids)}.parquet")
        return stream_files(spark, str(tmp_path / name), table_schema(name))

    return append_to_feed


@pytest.fixture
def dying_after(monkeypatch):
    """Provide a context manager that crashes a stream immediately after it publishes the given table."""

    @contextmanager
    def crash_after_publish(table):
        def publish_and_raise(version_log, *args, publish=VersionLog.publish, **kwargs):
            publish(version_log, *args, **kwargs)
            if version_log.root.endswith(table):
                raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patched.setattr(VersionLog, "publish", publish_and_raise)
            yield

    return crash_after_publish


def test_corrections_retract_superseded_order_versions(land, warehouse):
    def process_batch(*orders):
        streaming.start_corrections_stream(
            land("shop_orders", list(orders)), warehouse
        ).awaitTermination()
        return collect_sorted_tuples(
            read_live_customers(warehouse),
            "cust_key",
            "name",
            "total_amount",
            "last_order",
            "count_tier",
        )

    assert process_batch(
        make_order(10, 500, "2024-03-09", no="refunded", call="1", name="First"),
        make_order(11, 20, "2024-03-01", no="", call="1", name="Second"),
        make_order(12, 3, "2024-03-01", no="", call="1"),
        *(make_order(seq, seq, no="moved", call="2") for seq in range(100, 3_000)),
    ) == [
        ("1", "First", 523, day("2024-03-09"), "3회"),
        ("2", "", 2_999, day("2024-03-01"), "1회"),
    ]
    assert process_batch(
        make_order(20, 0, no="refunded", call="1"),
        make_order(5_000, 7, no="moved", call="3"),
        make_order(1, 9, no="moved", call="4"),
    ) == [
        ("1", "Second", 23, day("2024-03-01"), "2회"),
        ("3", "", 7, day("2024-03-01"), "1회"),
    ]
    assert collect_sorted_tuples(
        warehouse["order_ledger"].read().filter("sign < 0"), "seq", "amount"
    ) == [(10, 500), (2_999, 2_999)]
    assert collect_sorted_tuples(
        warehouse["tier_changes"].read(), "batch", "cust_key", "move"
    ) == [
        (0, "1", "joined"),
        (0, "2", "joined"),
        (1, "2", "left"),
        (1, "3", "joined"),
    ]


def test_ledger_prunes_batches_and_reconstructs_snapshots(rows, land, warehouse):
    daily_orders = [
        [
            make_order(1, 90_000, no="a", call="1", name="First"),
            make_order(2, 5, no="b", call="1", name="Second"),
        ],
        [
            make_order(10, 7, no="c", call="2"),
            make_order(11, 500_000, no="d", call="2"),
            make_order(12, 0, no="d", call="2"),
        ],
        [
            make_order(20, 0, no="b", call="1"),
            make_order(21, 20_000, no="e", call="1", name="Third"),
            make_order(9, 1, no="c"),
        ],
        [make_order(30, 0, no="a", call="1")],
    ]
    for day_offset, orders in enumerate(daily_orders, 1):
        for record in orders:
            record["fetched_at"] += timedelta(day_offset)

    snapshots = []
    with patch.object(
        BatchedTable,
        "read_batches",
        autospec=True,
        side_effect=BatchedTable.read_batches,
    ) as read_spy:
        for orders in daily_orders:
            streaming.start_corrections_stream(
                land("shop_orders", orders), warehouse
            ).awaitTermination()
            snapshots.append(read_live_customers(warehouse).toArrow())
    ledger, batches = read_spy.call_args.args
    assert batches == {0, 2, 3} and not any(
        "folder=1" in path for path in ledger.read_batches(batches).inputFiles()
    )
    stored_df = warehouse["live_customers"].read()
    assert collect_sorted_tuples(stored_df, "name", "total_amount", "batches") == [
        ("", 7, [1]),
        ("Third", 20_000, [2]),
    ]
    for batch, snapshot in enumerate(snapshots):
        assert_same_rows(customers_as_of(warehouse, batch), snapshot)

    tier_changes = collect_sorted_tuples(warehouse["tier_changes"].read())
    dated_changes = [
        (day("2024-01-02") + timedelta(batch), *change)
        for batch, *change in tier_changes
    ]
    assert (
        collect_sorted_tuples(
            daily_tier_changes(
                daily_ledger_entries(rows("shop_orders", *sum(daily_orders, [])))
            )
        )
        == dated_changes
    )
    assert [change for _, _, change, *_ in dated_changes] == [
        "joined",
        "joined",
        "up",
        "down",
    ]


def test_tier_changes_only_when_threshold_is_crossed(rows):
    def make_ledger_entries(*entries):
        fields = ", ".join(
            f"{name}: {data_type}"
            for name, data_type in {"sign": "int", **PURCHASE}.items()
        )
        records = (
            {"sign": sign, "cust_key": key, "amount": amount}
            for sign, key, amount in entries
        )
        return rows(f"{fields}, batch: bigint", *records)

    stored_df = apply_ledger_entries(
        make_ledger_entries(
            (1, "a", 99_999), (1, "b", 100_000), (1, "b", 5), (1, "c", 1), (1, "d", 7)
        )
    )
    changes_df = make_ledger_entries(
        (1, "a", 1),
        (-1, "b", 100_000),
        (1, "c", 99_998),
        (-1, "d", 7),
        (1, "e", 400_000),
    )
    assert collect_sorted_tuples(
        detect_tier_changes(apply_ledger_entries(changes_df, stored_df))
    ) == [
        ("a", "up", "10만원미만", "10-20만원", 99_999, 100_000),
        ("b", "down", "10-20만원", "10만원미만", 100_005, 5),
        ("d", "left", "10만원미만", None, 7, 0),
        ("e", "joined", None, "40만원이상", 0, 400_000),
    ]


def test_recount_is_needed_only_when_source_row_is_retracted(rows):
    def make_ledger_entries(*entries):
        fields = ", ".join(
            f"{name}: {data_type}"
            for name, data_type in {"sign": "int", **PURCHASE}.items()
        )
        records = (
            (sign, key, seq, "Kim", "", "", "", 10, day(order_date), 0)
            for sign, key, seq, order_date in entries
        )
        return rows(f"{fields}, batch: bigint", *records)

    stored_df = apply_ledger_entries(
        make_ledger_entries(
            *((1, key, seq, f"2024-03-0{seq}") for key in "abcd" for seq in (1, 2, 3))
        )
    )
    changes_df = make_ledger_entries(
        (-1, "a", 1, "2024-03-01"),
        (-1, "b", 2, "2024-03-02"),
        (-1, "c", 3, "2024-03-03"),
        (-1, "d", 3, "2024-03-03"),
        (1, "d", 9, "2024-03-03"),
    )
    actual = collect_sorted_tuples(
        apply_ledger_entries(changes_df, stored_df),
        "cust_key",
        "total_amount",
        "needs_recount",
    )
    assert actual == [
        ("a", 20, True),
        ("b", 20, False),
        ("c", 20, True),
        ("d", 30, False),
    ]


def test_corrections_handle_out_of_order_delivery_and_crashes(
    land, dying_after, warehouse, sample_dir, as_if_large
):
    orders = pq.read_table(f"{sample_dir}/shop_orders.parquet")

    def process_batch(slice_index):
        orders_stream = land(
            "shop_orders", orders[slice_index::3] if slice_index < 3 else []
        )
        streaming.start_corrections_stream(orders_stream, warehouse).awaitTermination()

    process_batch(2)
    with dying_after("order_ledger"):
        process_batch(0)
    with dying_after("tier_changes"):
        process_batch(3)
    with dying_after("live_customers"):
        process_batch(3)
    process_batch(1)
    expected = (
        connect_duckdb(sample_dir).sql(CUSTOMER_CORRECTIONS_MERGE).to_arrow_table()
    )
    assert_same_rows(read_live_customers(warehouse), expected)

    tiers = {}
    for _, key, from_tier, to_tier in collect_sorted_tuples(
        warehouse["tier_changes"].read(), "batch", "cust_key", "from_tier", "to_tier"
    ):
        assert tiers.pop(key, None) == from_tier
        tiers |= {key: to_tier} if to_tier else {}
    assert tiers == {
        row["cust_key"]: row["amount_tier"] for row in expected.to_pylist()
    }


def test_day_closes_exactly_at_cutoff_and_is_immutable(spark, land, warehouse):
    def process_batch(*orders):
        streaming.start_day_closing_stream(
            land("shop_orders", list(orders)), warehouse
        ).awaitTermination()
        return [
            (str(order_date), *totals)
            for order_date, *totals in collect_sorted_tuples(
                read_daily_totals(warehouse)
            )
        ]

    future_dated_row = ("2031-01-01", False, 1, 5, 0, 0)
    assert process_batch(
        make_order(1, 100, fetched="2024-03-01 04:00"),
        make_order(2, 5, "2031-01-01", fetched="2024-03-02"),
        make_order(3, 20, fetched="2024-03-03 14:59:59.999999"),
    ) == [("2024-03-01", False, 2, 120, 0, 0), future_dated_row]
    assert process_batch(make_order(4, 0, fetched="2024-03-03 15:00")) == [
        ("2024-03-01", True, 2, 120, 0, 0),
        future_dated_row,
    ]
    assert process_batch(
        make_order(5, 7, fetched="2024-03-03 15:00"),
        make_order(6, 1, fetched="2024-03-02"),
        make_order(7, 9, "2024-01-01", fetched="2024-03-04"),
    ) == [
        ("2024-01-01", True, 0, 0, 1, 9),
        ("2024-03-01", True, 2, 120, 2, 8),
        future_dated_row,
    ]
    assert collect_sorted_tuples(warehouse["closed_days"].read()) == [
        (day("2024-03-01"), 2, 120)
    ]
    assert collect_sorted_tuples(
        warehouse["late_orders"].read(), "seq", "delivered_late"
    ) == [(5, False), (6, True), (7, False)]
    assert (
        spark.read.format("statestore")
        .load(warehouse.progress_path("closed_days"))
        .count()
        == 1
    )
    assert collect_sorted_tuples(read_restatements(warehouse)) == [
        (day("2024-01-01"), 1, day("2024-03-04"), 0, 0, 1, 9, 1, 9),
        (day("2024-03-01"), 1, day("2024-03-02"), 2, 120, 1, 1, 3, 121),
        (day("2024-03-01"), 2, day("2024-03-04"), 2, 120, 1, 7, 4, 128),
    ]


def test_changed_settings_cannot_reopen_a_published_day(land, warehouse):
    def process_batch(*orders, **settings):
        streaming.start_day_closing_stream(
            land("shop_orders", list(orders)), warehouse, **settings
        ).awaitTermination()

    process_batch(
        make_order(1, 100, fetched="2024-03-01 04:00"),
        make_order(2, 0, fetched="2024-03-05"),
    )
    for overrides in ({"allowance": timedelta(days=9)}, {"tz": "UTC"}):
        with pytest.raises(streaming.SettingsChanged, match="2 days"):
            process_batch(**overrides)
    process_batch(
        make_order(3, 5, fetched="2024-03-06"),
        make_order(4, 0, fetched="2024-04-01"),
        allowance=timedelta(hours=48),
    )
    assert collect_sorted_tuples(warehouse["closed_days"].read()) == [
        (day("2024-03-01"), 1, 100)
    ]


def test_closing_time_uses_allowed_lateness_and_time_zone(rows):
    orders_df = rows(
        "shop_orders",
        *(
            make_order(1, on="2024-03-31", fetched=f"2024-03-31 {at}")
            for at in ("22:59", "23:00")
        ),
    )
    closing_times_df = with_closing_times(
        orders_df, timedelta(hours=1), "Europe/Berlin"
    ).orderBy("fetched_at")
    assert [row.clock >= row.closes for row in closing_times_df.collect()] == [
        False,
        True,
    ]


def test_late_order_counts_match_day_closing_for_each_allowance(rows):
    fetch_times = [
        "2024-02-01",
        "2024-03-01 14:59:59.9",
        "2024-03-01 15:00",
        "2024-03-03 15:00",
        "2024-03-04 14:59",
    ]
    orders_df = rows(
        "shop_orders",
        *(
            make_order(seq, 2**seq, fetched=fetched_at)
            for seq, fetched_at in enumerate(fetch_times)
        ),
        make_order(5, 33, "2024-03-02", fetched="2024-03-03"),
        make_order(6, 0, fetched="2025-01-01"),
        make_order(7, on=None),
    )
    outcomes = collect_sorted_tuples(allowance_outcomes(orders_df))
    assert outcomes == [(0, 4, 61, 61 / 64, 2), (1, 2, 24, 24 / 64, 1), (3, 0, 0, 0, 0)]
    for days, late_orders, *_ in outcomes:
        assert (
            with_closing_times(orders_df, timedelta(days))
            .filter(col("clock") >= col("closes"))
            .count()
            == late_orders
        )


def test_days_are_published_exactly_once_despite_crashes(
    land, dying_after, warehouse, sample_dir
):
    orders = pq.read_table(f"{sample_dir}/shop_orders.parquet").sort_by("fetched_at")

    def process_batch(records):
        streaming.start_day_closing_stream(
            land("shop_orders", records), warehouse
        ).awaitTermination()

    with dying_after("late_orders"):
        process_batch(orders[:1_000])
    with dying_after("closed_days"):
        process_batch(orders[1_000:2_500])
    process_batch(orders[2_500:])
    assert_same_rows(
        read_daily_totals(warehouse),
        connect_duckdb(sample_dir).sql(DAY_FIGURES).to_arrow_table(),
    )


def test_reconciliation_emits_without_waiting_for_both_feeds(
    land, dying_after, warehouse
):
    def process_batch(runs, orders):
        feeds = land("daily_runs", runs), land("shop_orders", orders)
        streaming.start_reconciliation_stream(*feeds, warehouse).awaitTermination()
        return collect_sorted_tuples(
            warehouse["ad_shop_days"].read(),
            "run_id",
            "spend",
            "shop_revenue",
            "shop_roas",
            "gap",
        )

    assert process_batch([], [make_order(1, 300)]) == [(None, 0, 300, 0, 1)]
    with dying_after("ad_shop_days"):
        process_batch(
            [run(5, "2024-03-01", ad(100, 3)), run(6, "2024-03-02", ad(40))],
            [make_order(2, 100)],
        )
    assert process_batch([run(4, "2024-03-01", ad(9))], []) == [
        (5, 100, 400, 4, -1),
        (6, 40, 0, 0, None),
    ]
    assert process_batch([run(7, "2024-03-02")], [make_order(3, 8, "2024-03-02")]) == [
        (5, 100, 400, 4, -1),
        (7, 0, 8, 0, 1),
    ]


def test_reconciliation_matches_full_outer_join(spark, sample_dir):
    shop = ShopDataset(spark, sample_dir)
    reconciled_df = reconcile_feeds(
        shop.table("daily_runs"), day_orders(shop.table("shop_orders"))
    )
    assert_same_rows(
        reconciled_df, connect_duckdb(sample_dir).sql(RECONCILED_FEEDS).to_arrow_table()
    )


def test_order_is_flagged_unreported_only_after_both_feeds_pass_deadline(
    spark, rows, land, warehouse
):
    all_runs, all_orders = [], []

    def process_batch(runs, orders):
        all_runs.extend(runs)
        all_orders.extend(orders)
        feeds = land("daily_runs", runs), land("shop_orders", orders)
        streaming.start_rerun_alerts_stream(*feeds, warehouse).awaitTermination()
        return collect_sorted_tuples(
            warehouse["unreported_orders"].read(), "seq", "delivered_late"
        )

    def recompute_overdue_orders():
        arrivals_df = get_order_arrivals(rows("shop_orders", *all_orders))
        return [
            (seq, False)
            for (seq,) in collect_sorted_tuples(
                find_overdue_orders(arrivals_df, rows("daily_runs", *all_runs)), "seq"
            )
        ]

    fetch_times = {
        1: "2024-03-02",
        2: "2024-03-02 00:00:00.000001",
        3: "2024-03-02 00:00:01",
        4: "2024-03-20",
    }
    assert (
        process_batch(
            [],
            [
                make_order(seq, fetched=fetched_at)
                for seq, fetched_at in fetch_times.items()
            ],
        )
        == []
        == recompute_overdue_orders()
    )
    runs = [
        run(1, "2024-03-01", started="2024-03-02"),
        run(2, "2024-03-03", started="2024-03-04 00:00:02"),
    ]
    # After a restart, an overdue order is not emitted until both feeds have received new data.
    assert process_batch(runs, []) == [] and recompute_overdue_orders() == [(2, False)]
    assert (
        process_batch(runs[1:], [make_order(6, fetched="2024-03-20")])
        == [(2, False)]
        == recompute_overdue_orders()
    )
    assert process_batch([], [make_order(5, fetched="2024-03-01 04:00")]) == [
        (2, False),
        (5, True),
    ]

    join_state_df = spark.read.load(
        warehouse.progress_path("unreported_orders"), "statestore", joinSide="left"
    )
    assert collect_sorted_tuples(join_state_df, "value.seq") == [(3,), (4,), (6,)]


def test_rerun_alerts_handle_lag_in_either_feed_and_a_crash(
    land, dying_after, warehouse, sample_dir
):
    orders = pq.read_table(f"{sample_dir}/shop_orders.parquet").sort_by("fetched_at")
    runs = pq.read_table(f"{sample_dir}/daily_runs.parquet").sort_by("started_at")

    def process_batch(new_runs, new_orders):
        feeds = land("daily_runs", new_runs), land("shop_orders", new_orders)
        streaming.start_rerun_alerts_stream(*feeds, warehouse).awaitTermination()

    process_batch(runs[:100], orders[:500])
    with dying_after("unreported_orders"):
        process_batch([], orders[500:])
    process_batch(runs[100:], [])
    expected = connect_duckdb(sample_dir).sql(UNREPORTED_ORDER_DAYS).to_arrow_table()
    assert_same_rows(read_days_to_rerun(warehouse), expected)
