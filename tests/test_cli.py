"""End-to-end tests for every CLI subcommand. All orders and messages are synthetic."""

import json
import shlex
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from storetally.cli import COMMANDS, main
from storetally.columns import SHOP_TIME_ZONE, time_zone
from storetally.ingest import land_pages
from tests.records import (
    ad,
    item,
    line,
    message,
    make_oms_order,
    make_order,
    page,
    reply,
    run,
    make_shop_response,
)
from tests.support import write_tables


@pytest.fixture
def cli(data_dir, tmp_path, capsys):
    """Provide a command runner that expands IN, STORE and OUT to directories and returns the parsed JSON result."""
    yesterday = datetime.now(time_zone(SHOP_TIME_ZONE)).date() - timedelta(days=1)
    input_dir = data_dir(
        shop_orders=[make_order(1, call="1", no="a"), make_order(2, call="2", no="a")],
        api_pages=[page(1, 1, 0, make_shop_response(make_order(1, call="1")))],
        oms_orders=[
            make_oms_order(1, "a", item("tee"), item("cap")),
            make_oms_order(2, "b", item("tee"), on=yesterday),
        ],
        stored_sales=[line("old", "tee")],
        export_rows=[(1, 0, "f", ["heading"]), (1, 1, "f", ["too short"])],
        daily_runs=[run(1, "2024-03-01", ad(10)), run(2, "2024-03-03")],
        chat_messages=[message(1, "매출")],
        allowed_users=[("staff",)],
    )
    placeholder_dirs = {
        "IN": input_dir,
        "STORE": str(tmp_path / "warehouse"),
        "OUT": str(tmp_path / "out"),
    }

    def run_command(arguments: str) -> dict:
        assert (
            main([placeholder_dirs.get(arg, arg) for arg in shlex.split(arguments)])
            == 0
        )
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


def read_exported_column(result: dict, column: str) -> list:
    """Read one column from the JSON export referenced by a command's result."""
    files = sorted(Path(result["folder"]).glob("*.json"))
    return [
        json.loads(record)[column]
        for path in files
        for record in path.read_text("utf-8").splitlines()
    ]


def test_customer_commands(cli):
    assert cli("rebuild-customers --input IN --warehouse STORE --tz Asia/Seoul") == {
        "customers": 2
    }
    export_result = cli(
        "export-customers-csv --warehouse STORE --output OUT --view count --tier 1회 --search 2"
    )
    assert export_result["customers"] == 1
    list_result = cli("list-customers --warehouse STORE --sort-by phone --output OUT")
    assert read_exported_column(list_result, "phone") == ["2", "1"]
    assert cli("write-dashboard --warehouse STORE --output OUT")["documents"] == 3
    assert cli("merge-corrections --input IN --warehouse STORE") == {"customers": 1}


def test_customer_lookup_commands(cli):
    cli("rebuild-customers --input IN --warehouse STORE")
    assert cli("index-customers --warehouse STORE") == {"customers": 2, "grams": 2}
    assert read_exported_column(
        cli("look-up-customers --warehouse STORE --texts 2 9 --output OUT"), "phone"
    ) == ["2"]
    assert read_exported_column(
        cli("look-up-customers --warehouse STORE --texts 9 --totals --output OUT"),
        "hits",
    ) == [0]


def test_page_commands(cli):
    assert cli("ingest-pages --feed shop --input IN --warehouse STORE") == {
        "rows": 1,
        "quarantined": 0,
    }
    assert (
        cli("update-customers --input IN --warehouse STORE --lease-hours 0.5")[
            "total_amount"
        ]
        == 1_000
    )
    status = cli("status --warehouse STORE")
    assert (status["customer_update"]["result"]["customers"], status["unused"]) == (
        1,
        [],
    )
    assert cli("stage-orders --input IN --output OUT") == {
        "shop_orders": 1,
        "oms_orders": 0,
    }
    assert cli("export-customers-json --input IN --output OUT")["customers"] == 1
    assert cli("run-landed-days --input IN --warehouse STORE") == {
        "days": 1,
        "crawls_rejected": 0,
    }
    assert cli("publish-exports --input IN --output OUT") == {
        "customers_data.json": 1,
        "orders_with_products.json": 1,
    }


def test_sales_commands(cli):
    assert cli("load-sales --input IN --warehouse STORE --grain day") == {
        "merged": 1,
        "valid": 0,
        "duplicates": 0,
        "stored": 0,
    }
    assert cli("import-sales --input IN --warehouse STORE") == {"stored": 1}
    assert cli("refresh-sales --input IN --warehouse STORE") == {"stored": 4}
    assert read_exported_column(
        cli("top-products --warehouse STORE --year 2024 --season 봄 --output OUT"),
        "product",
    ) == ["tee"]
    assert read_exported_column(
        cli("sales-trend --warehouse STORE --keywords CAP --output OUT"), "yearmonth"
    ) == ["2025-02"]
    show_result = cli(
        "show-table --stored product_sales --warehouse STORE --where year<2025 --output OUT"
    )
    assert read_exported_column(show_result, "order_no") == ["old"]
    (csv_path,) = Path(
        cli("write-sales-report --warehouse STORE --output OUT")["best_sellers"]
    ).glob("*.csv")
    _, *ranked_rows = (
        record.split(",")[:5] for record in csv_path.read_text("utf-8").splitlines()
    )
    assert ranked_rows == [["1", "tee", "3", "3", "300"], ["2", "cap", "1", "1", "100"]]


def test_order_commands(cli):
    assert cli("export-order-lines --input IN --output OUT")["lines"] == 1
    assert (
        cli(
            "export-order-lines --input IN --output OUT --from 2025-02-01 --to 2025-02-01 --tab OSS02"
        )["lines"]
        == 2
    )
    assert cli("export-picking-list --input IN --output OUT")["orders"] == 2


def test_status_commands(cli):
    assert cli("merge-statuses --input IN --warehouse STORE") == {"spells": 2}
    assert sorted(
        read_exported_column(
            cli("list-statuses --warehouse STORE --extract 1 --output OUT"), "order_no"
        )
    ) == ["a", "b"]


def test_order_commands_read_api_responses_from_landing_dir(cli, rows, tmp_path):
    def make_oms_page(page_no: int) -> dict:
        sections = [{"orderSectionItemList": [{"prodName": "tee"}]}]
        record = {
            "orderNo": page_no,
            "sectionStatusCd": "OSS02",
            "orderSectionList": sections,
            "orderMemos": [{}],
        }
        return page(page_no, 1, page_no, {"data": {"list": [record]}}, "oms")

    landing_dir = tmp_path / "landing"
    land_pages(rows("api_pages", make_oms_page(1), make_oms_page(2)), str(landing_dir))
    assert (
        cli(f"export-picking-list --landing {landing_dir} --output OUT")["orders"] == 2
    )
    assert read_exported_column(
        cli(f"list-memos --landing {landing_dir} --max-pages 1 --output OUT"),
        "order_no",
    ) == ["1"]


def test_daily_commands(cli):
    assert len(cli("run-daily --input IN --warehouse STORE")["written"]) == 5
    assert cli("backfill-days --input IN --warehouse STORE") == {"added": 1}
    assert cli("status --warehouse STORE")["last_report_date"] == "2024-03-03"
    assert cli("export-digests --warehouse STORE --output OUT")["digests"] == 3
    assert cli("write-reports --input IN --output OUT")["documents"] == 2
    assert cli(
        "write-commentary --input IN --warehouse STORE --model string:capwords"
    ) == {"answered": 1, "failed": 0}


def test_daily_job_reports_missing_inputs(cli, tmp_path):
    (tmp_path / "partial").mkdir()
    shutil.copy(tmp_path / "input" / "daily_runs.parquet", tmp_path / "partial")
    daily_result = cli(
        f"run-daily --input {tmp_path / 'partial'} --warehouse STORE --day 2024-03-01"
    )
    assert (
        daily_result["written"] == ["daily_stats"] and len(daily_result["missing"]) == 4
    )

    morning_result = cli(
        f"run-morning --input {tmp_path / 'partial'} --warehouse STORE --output OUT --day 2024-03-03"
    )
    assert (morning_result["tables"], morning_result["commentary"]) == (
        ["daily_stats"],
        None,
    )
    assert [path.name for path in Path(morning_result["report"]).glob("*.html")] == [
        "report_2024-03-03.html"
    ]


def test_chat_commands(cli, tmp_path, warehouse):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"money": ["매출"]}', "utf-8")
    assert cli(f"route-chat --input IN --warehouse STORE --rules {rules_path}") == {
        "messages": 1
    }
    assert warehouse["routed_messages"].read().first().intent == "money"
    assert cli("answer-chat --input IN --warehouse STORE") == {"replies": 1}
    assert cli("refresh-backlog --input IN --warehouse STORE") == {"families": 2}
    cli("refresh-sales --input IN --warehouse STORE")
    backlog, ranking, blank = cli(
        "ask --warehouse STORE --questions '배송 대기' 베스트셀러 ' '"
    )["answers"]
    assert (backlog["intent"], ranking["intent"]) == ("delivery", "products")
    assert (
        "1. tee 2개" in backlog["reply"]
        and "2. cap (1개" in ranking["reply"]
        and "적어 주세요" in blank["reply"]
    )


def test_keyword_labeling_and_model_commands(cli, rows, tmp_path):
    rows(
        "keyword: string, priority: int, label: string", ("매출", 1, "money")
    ).write.parquet(f"{tmp_path}/rules")
    assert read_exported_column(
        cli(f"label-chat --input IN --rule-table {tmp_path}/rules --output OUT"),
        "label",
    ) == ["money"]

    truncated_reply = reply(
        1, "2024-03-01", '{"overall_assessment": "good", "weekly_tr'
    )
    write_tables(
        tmp_path / "input",
        {"model_replies": [truncated_reply], "chat_messages": [message(7, "안녕")]},
    )
    assert cli("salvage-commentary --input IN --warehouse STORE") == {"salvaged": 1}
    answers = cli(
        "answer-open-questions --input IN --warehouse STORE --model string:capwords --output OUT"
    )
    assert read_exported_column(answers, "message_id") == [7]


def test_follow_streams_edits_and_late_orders(cli, tmp_path, configure, capsys):
    configure("spark.sql.shuffle.partitions", "1")
    orders = [
        make_order(1, call="1", fetched="2024-03-01"),
        make_order(2, 30, call="2", fetched="2024-03-09"),
    ]
    landing_dir = write_tables(tmp_path / "landing", {"shop_orders": orders})
    cli(f"follow --table live_customers --landing {landing_dir} --warehouse STORE")
    assert read_exported_column(
        cli("list-customers --warehouse STORE --as-of-batch 0 --output OUT"), "phone"
    ) == ["1", "2"]

    closed_days_command = f"follow --table closed_days --landing {landing_dir} --warehouse {tmp_path / 'warehouse'}"
    cli(closed_days_command)
    assert read_exported_column(
        cli("list-days --warehouse STORE --output OUT"), "late_revenue"
    ) == [30]
    assert read_exported_column(
        cli("list-restatements --warehouse STORE --output OUT"), "restated_revenue"
    ) == [1_030]
    assert main([*closed_days_command.split(), "--allowance-hours", "720"]) == 1
    assert "storetally: closed_days was started with" in capsys.readouterr().err


def test_follow_streams_from_one_landing_dir(cli, tmp_path, warehouse):
    (tmp_path / "landing").mkdir()
    shutil.copy(tmp_path / "input" / "chat_messages.parquet", tmp_path / "landing")
    cli(
        f"follow --table chat_intent_counts --landing {tmp_path / 'landing'} --input IN --warehouse STORE"
    )
    assert warehouse["chat_intent_counts"].read().first().messages == 1


def test_follow_streams_from_two_landing_dirs(cli, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "1")
    for feed in ("shop_orders", "daily_runs"):
        (tmp_path / feed).mkdir()
        shutil.copy(tmp_path / "input" / f"{feed}.parquet", tmp_path / feed)
    landing_args = (
        f"--landing {tmp_path / 'shop_orders'} --runs-landing {tmp_path / 'daily_runs'}"
    )
    cli(
        f"follow --table unreported_orders {landing_args} --warehouse STORE --wait-hours 12"
    )
    assert (
        read_exported_column(
            cli("list-reruns --warehouse STORE --output OUT"), "report_date"
        )
        == []
    )


def test_sales_summary_commands(cli):
    cli("import-sales --input IN --warehouse STORE")
    cli("summarize-sales --warehouse STORE")
    assert read_exported_column(
        cli("keyword-trends --warehouse STORE --keywords T_E cap --output OUT"),
        "keyword",
    ) == ["T_E"]
    leaders = cli("period-leaders --warehouse STORE --year 2024 --output OUT")
    assert read_exported_column(leaders, "period") == [
        "all",
        "2024-spring",
        "2024-03",
        "2024",
    ]


def test_product_lookup_commands(cli):
    cli("refresh-sales --input IN --warehouse STORE")
    cli("summarize-sales --warehouse STORE")
    totals = cli("sales-totals --warehouse STORE --products tee cap")
    assert totals == {"total_qty": 3, "total_revenue": 300, "order_count": 2}
    assert read_exported_column(
        cli("product-seasons --warehouse STORE --products cap --output OUT"), "season"
    ) == ["winter"]
    assert read_exported_column(
        cli("attach-rates --warehouse STORE --limit 1 --output OUT"), "attach_rate"
    ) == [0.5]


def test_module_covers_every_command():
    source = Path(__file__).read_text("utf-8")
    assert [
        command.name for command in COMMANDS if f'"{command.name} --' not in source
    ] == []


def test_named_queries(cli):
    assert cli("query --name customer_kpis --input IN")["columns"][0] == "customers"
    availability = cli(
        "query --name data_availability --input IN --set as_of=2024-03-04 --output OUT"
    )
    assert read_exported_column(availability, "stale") == [False]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("load-sales --csv ABSENT --warehouse ABSENT", "no export found"),
        ("list-customers --warehouse ABSENT", "nothing has been written"),
        ("list-memos --input ABSENT --max-pages 3", "--max-pages needs --landing"),
        (
            "follow --table chat_intent_counts --landing ABSENT --warehouse ABSENT",
            "following chat_intent_counts needs",
        ),
        (
            "query --name recent_orders --input ABSENT --set size=3",
            "recent_orders has no parameter size; it has limit",
        ),
    ],
)
def test_expected_failure_prints_one_line_error(
    spark, tmp_path, capsys, arguments, complaint
):
    assert (
        main(
            [
                str(tmp_path / "absent") if arg == "ABSENT" else arg
                for arg in arguments.split()
            ]
        )
        == 1
    )
    assert capsys.readouterr().err.startswith(f"storetally: {complaint}")
