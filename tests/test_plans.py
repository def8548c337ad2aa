"""Run every named query on sample, corrupted and empty tables, comparing it with its reference SQL if available."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from storetally.cli import named_queries
from storetally.inputs import TABLE_FIELDS
from storetally.reports import DAILY_DIGEST_VALUES
from storetally.sales import NoExports
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    write_tables,
)

QUERIES = named_queries()

NON_NULLABLE_COLUMNS = {
    "shop_orders": {"seq", "fetched_at"},
    "oms_orders": {"seq", "extract_id", "order_no"},
    "stored_sales": {"product", "option_name", "qty", "price"},
    "export_rows": {"file_id", "row_no", "file_name", "cells"},
    "export_workbooks": {"file_id", "file_name"},
    "api_pages": {"page_id", "feed", "crawl_id", "page_no", "fetched_at"},
    "daily_runs": {"run_id", "report_date", "started_at"},
    "ad_campaign_rows": {"seq", "run_id"},
    "competitor_listings": {"run_id", "brand", "sort_code"},
    "model_replies": {"reply_id", "report_date", "kind"},
    "chat_messages": {"message_id", "received_at"},
    "allowed_users": {"user_id"},
}
TABLES_ALLOWING_DUPLICATES = {
    "stored_sales",
    "competitor_listings",
    "chat_messages",
    "allowed_users",
}
REQUIRED_NONEMPTY_INPUTS = {
    "sales_export_load": "export_rows",
    "sales_workbook_load": "export_workbooks",
}


def inject_random_nulls(value, rng: random.Random, required=False):
    """Return the value with nulls injected at random at any nesting level, including inside JSON strings."""
    if not required and rng.random() < 0.04:
        return None
    if isinstance(value, dict):
        return {name: inject_random_nulls(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        return [inject_random_nulls(entry, rng) for entry in value]
    if isinstance(value, str) and value.startswith("{"):
        try:
            return json.dumps(
                inject_random_nulls(json.loads(value), rng, required=True)
            )
        except ValueError:
            return value
    return value


def damaged(sample_dir: str, table_name: str) -> list[dict]:
    """Return a sample table's rows in random order, with injected nulls and, where allowed, duplicates."""

    def corrupt_record(record: dict) -> dict:
        # Seed by content so that redelivered rows remain exact duplicates.
        record_rng = random.Random(repr(record))
        return {
            column: inject_random_nulls(
                value, record_rng, column in NON_NULLABLE_COLUMNS[table_name]
            )
            for column, value in record.items()
        }

    rng = random.Random(table_name)
    records = [
        corrupt_record(record)
        for record in pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
    ]
    if table_name in TABLES_ALLOWING_DUPLICATES:
        records += rng.choices(records, k=len(records) // 5)
    rng.shuffle(records)
    return records


@pytest.fixture(scope="module", params=["sample", "damaged", "empty"])
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Run the selected queries concurrently on one dataset; return its DuckDB connection and (plan, rows) futures."""
    session, input_dir = spark.newSession(), sample_dir
    if request.param == "damaged":
        # Disable automatic broadcast joins to exercise the plans used for large tables.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        input_dir = write_tables(
            tmp_path_factory.mktemp("damaged"),
            {name: damaged(sample_dir, name) for name in TABLE_FIELDS},
        )
    elif request.param == "empty":
        input_dir = write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_FIELDS, ())
        )

    def execute(query):
        result_df = query(session, input_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected = {
        test.callspec.params.get("name")
        for test in request.session.items
        if hasattr(test, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(execute, query)
            for name, query in QUERIES.items()
            if name in selected
        }
    return connect_duckdb(input_dir), futures


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    connection, futures = outcomes
    if (
        name in REQUIRED_NONEMPTY_INPUTS
        and not connection.sql(
            f"FROM {REQUIRED_NONEMPTY_INPUTS[name]} LIMIT 1"
        ).fetchall()
    ):
        assert isinstance(futures[name].exception(), NoExports)
        return
    plan, result = futures[name].result()

    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan

    reference_sql = getattr(import_module(QUERIES[name].__module__), name.upper(), None)
    if name == "daily_digest":
        result = result.drop_columns("digest")
        reference_sql = DAILY_DIGEST_VALUES
    if reference_sql:
        assert_same_rows(result, connection.sql(reference_sql).to_arrow_table())
