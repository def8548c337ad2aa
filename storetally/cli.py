"""Command-line interface with one subcommand per job. Each prints its result as one line of JSON."""

import json
import logging
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta
from inspect import Parameter, getmembers, isfunction, signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from storetally import (
    SPARK_SETTINGS,
    ads,
    analyses,
    briefing,
    chat,
    chat_replies,
    competitors,
    corrections,
    customer_analytics,
    customer_index,
    customers,
    daily,
    day_closing,
    ingest,
    keyword_rules,
    landed,
    live_customers,
    open_questions,
    orders,
    product_index,
    products,
    reports,
    rerun_alerts,
    sales,
    sales_summaries,
    salvage,
    status_history,
    streaming,
)
from storetally.briefing import LanguageModel, NoRun
from storetally.chat import INTENT_RULES, routed_questions
from storetally.columns import SHOP_TIME_ZONE, time_zone
from storetally.customers import (
    SORTABLE,
    VIEWS,
    CustomerSearch,
    drop_internal_columns,
    sort_customers,
)
from storetally.daily import last_stored_day
from storetally.ingest import INGESTS, extract_desk_orders, read_landed_pages
from storetally.inputs import (
    LINE_FIELDS,
    OMS_ITEM_TYPES,
    oms_schema,
    stream_files,
    table_schema,
)
from storetally.landed import update_log
from storetally.orders import STATUS_TABS
from storetally.products import SEASON_NAMES
from storetally.sales import NoExports, read_csv_exports, read_workbook_files
from storetally.storage import (
    DEFAULT_BUCKETS,
    DEFAULT_LEASE,
    AlreadyRunning,
    Warehouse,
    write_json,
)
from storetally.streaming import STREAM_INPUTS, SettingsChanged

JOB_MODULES = (
    orders,
    sales,
    products,
    ads,
    analyses,
    competitors,
    daily,
    customers,
    customer_analytics,
    ingest,
    landed,
    reports,
    briefing,
    chat,
    chat_replies,
    open_questions,
    status_history,
    sales_summaries,
    salvage,
    customer_index,
    keyword_rules,
    product_index,
    corrections,
    live_customers,
    day_closing,
    rerun_alerts,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the job functions whose only required parameters are ``spark`` and ``data_dir``, keyed by name.

    Queries that write data use a new temporary warehouse and return the written rows.
    """
    queries = {}
    for module in JOB_MODULES:
        for name, function in getmembers(module, isfunction):
            parameters = signature(function).parameters.values()
            if [
                param.name for param in parameters if param.default is Parameter.empty
            ] == ["spark", "data_dir"]:
                queries[name] = function
    return queries


# --- Options shared across subcommands --------------------------------------------------------------------------------


def json_file(path: str) -> dict:
    """Read and parse a local JSON file."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def language_model(name: str) -> LanguageModel:
    """Resolve a ``module:function`` reference to a language model."""
    return LanguageModel(pkgutil.resolve_name(name))


def hours(text: str) -> timedelta:
    """Parse a number of hours into a timedelta."""
    return timedelta(hours=float(text))


def setting(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` pair, reading the value as JSON or an ISO date or datetime, falling back to a string."""
    name, value = text.split("=", 1)
    for parse in (json.loads, date.fromisoformat, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


OPTIONS = {
    # Inputs, outputs and storage layout.
    "--input": {"help": "folder with the input tables, as <name>.parquet"},
    "--landing": {"help": "folder in which the input files arrive"},
    "--warehouse": {"help": "folder with the stored tables"},
    "--output": {"help": "folder for the export"},
    "--grain": {
        "choices": ("month", "day"),
        "default": "day",
        "help": "what one folder of a new dated table holds",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "how many folders a new keyed table gets",
    },
    "--feed": {"choices": list(INGESTS), "help": "the API that sent the responses"},
    # Dates and times.
    "--tz": {
        "default": SHOP_TIME_ZONE,
        "help": "the shop's time zone, as an offset or region (default: %(default)s)",
    },
    "--day": {"type": date.fromisoformat, "help": "one report day"},
    "--from": {"dest": "first", "type": date.fromisoformat, "help": "first order date"},
    "--to": {"dest": "last", "type": date.fromisoformat, "help": "last order date"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time stamped on the export (default: now)",
    },
    "--lease-hours": {
        "type": hours,
        "default": DEFAULT_LEASE,
        "help": "when an unfinished update counts as dead",
    },
    # Customer list.
    "--view": {
        "choices": list(VIEWS),
        "default": "amount",
        "help": "tiers by spend or by order count",
    },
    "--tier": {"help": "one tier of the view (default: all)"},
    "--search": {"default": "", "help": "a piece of a name, email or phone"},
    "--sort-by": {
        "choices": SORTABLE,
        "help": "the column to sort by (default: the view's figure)",
    },
    "--ascending": {"action": "store_true", "help": "lowest first"},
    "--live": {
        "action": "store_true",
        "help": "use the table that follow --table live_customers keeps",
    },
    "--as-of-batch": {
        "type": int,
        "help": "use that table as it stood after one batch of its stream",
    },
    "--searches": {"help": "Parquet table with a search_text column"},
    "--texts": {"nargs": "+", "help": "pieces of names, emails or phones"},
    "--totals": {
        "action": "store_true",
        "help": "one row per search instead of one per match",
    },
    # Product sales.
    "--products": {"nargs": "+", "default": [], "help": "exact product names"},
    "--csv": {"nargs": "+", "help": "CSV files or folders, in load order"},
    "--xlsx": {"nargs": "+", "help": ".xlsx files or folders, in load order"},
    "--single-line": {
        "action": "store_true",
        "help": "no CSV cell holds a line break, so large files can be split",
    },
    "--year": {"type": int, "help": "one calendar year (default: all)"},
    "--season": {
        "choices": [*SEASON_NAMES, *SEASON_NAMES.values()],
        "help": "one season (default: all)",
    },
    "--limit": {
        "type": int,
        "default": 20,
        "help": "length of the ranking (default: %(default)s)",
    },
    "--keywords": {
        "nargs": "+",
        "default": [""],
        "help": "pieces of product names (default: the whole range)",
    },
    "--keyword-table": {
        "help": "Parquet table with a keyword column, in the place of --keywords"
    },
    # Order management.
    "--tab": {"choices": STATUS_TABS, "help": "one status tab (default: all orders)"},
    "--max-pages": {
        "type": int,
        "help": "with --landing, only each crawl's first pages, which hold the newest orders",
    },
    "--extract": {"type": int, "help": "the extract as of which to see the orders"},
    # Chat and commentary.
    "--rule-table": {"help": "Parquet table of keyword, priority and label"},
    "--rules": {
        "type": json_file,
        "default": INTENT_RULES,
        "help": "JSON file of intent: [keywords], by priority",
    },
    "--model": {
        "type": language_model,
        "help": "module:function that turns a prompt into a reply",
    },
    "--questions": {"nargs": "+", "help": "the questions, each as one argument"},
    "--as-asked": {
        "action": "store_true",
        "help": "answer from the input tables as they were at each question",
    },
    # Streaming.
    "--table": {"choices": list(STREAM_INPUTS), "help": "the table to keep current"},
    "--interval": {
        "help": "keep running with a batch this often, e.g. '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1_000,
        "help": "most files in one batch (default: %(default)s)",
    },
    "--runs-landing": {
        "help": "the folder in which the daily runs arrive, for tables that follow two feeds"
    },
    "--wait-hours": {
        "type": hours,
        "default": rerun_alerts.WAIT,
        "help": "how long an order waits for a daily run",
    },
    "--allowance-hours": {
        "type": hours,
        "default": day_closing.ALLOWANCE,
        "help": "how long an ended day stays open",
    },
    # Named queries and stored tables.
    "--name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--set": {
        "type": setting,
        "nargs": "+",
        "default": [],
        "help": "the query's parameters, e.g. as_of=2025-08-01",
    },
    "--stored": {"help": "the name of a warehouse table"},
    "--where": {"default": "true", "help": "a Spark SQL condition on its rows"},
}


# --- Subcommand definition and shared helpers -------------------------------------------------------------------------

Handler = Callable[[SparkSession, Namespace], dict]

ROWS_SHOWN = 50


class UsageError(ValueError):
    """Raised when options are valid individually but not in combination."""


@dataclass(frozen=True)
class Command:
    """A subcommand and its options. If ``one_of`` is not empty, exactly one of its options is required."""

    handler: Handler
    required: Sequence[str]
    one_of: Sequence[str]
    optional: Sequence[str]

    @property
    def name(self) -> str:
        """The handler's name, with underscores replaced by hyphens."""
        return self.handler.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        """The handler's docstring, used as help text."""
        return self.handler.__doc__

    def configure(self, parser: ArgumentParser) -> None:
        """Add the options to the subcommand's parser."""
        parser.set_defaults(handler=self.handler)
        if self.one_of:
            exclusive_group = parser.add_mutually_exclusive_group(required=True)
            for flag in self.one_of:
                exclusive_group.add_argument(flag, **OPTIONS[flag])
        for flag in (*self.required, *self.optional):
            parser.add_argument(flag, required=flag in self.required, **OPTIONS[flag])


def command(
    *required: str, one_of: Sequence[str] = (), optional: Sequence[str] = ()
) -> Callable[[Handler], Command]:
    """Return a decorator that turns a ``(spark, args)`` handler into a subcommand."""
    return lambda handler: Command(handler, required, one_of, optional)


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Return the warehouse at ``--warehouse``, applying ``--grain`` and ``--buckets`` if the command accepts them."""
    layout = {
        name: getattr(args, name) for name in ("grain", "buckets") if name in args
    }
    return Warehouse(spark, args.warehouse, **layout)


def read_responses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read API responses from ``--landing`` if set, otherwise from the ``api_pages`` table in ``--input``."""
    if args.landing:
        return read_landed_pages(spark, args.landing)
    return spark.read.schema(table_schema("api_pages")).parquet(
        f"{args.input}/api_pages.parquet"
    )


def now(args: Namespace) -> datetime:
    """Return the current time in the ``--tz`` time zone."""
    return datetime.now(time_zone(args.tz))


def yesterday(args: Namespace) -> date:
    """Return yesterday's date in the ``--tz`` time zone."""
    return now(args).date() - timedelta(days=1)


def export_or_show(rows: DataFrame, args: Namespace) -> dict:
    """Export all rows as JSON lines if ``--output`` is set, otherwise print the first ``ROWS_SHOWN`` rows."""
    if args.output:
        return {
            "folder": write_json(rows, args.output, f"{args.handler.__name__}.json")
        }
    rows.show(ROWS_SHOWN, truncate=60)
    return {"columns": rows.columns}


# --- Customers --------------------------------------------------------------------------------------------------------

SEARCH_OPTIONS = ("--view", "--tier", "--search", "--live", "--as-of-batch")


def _read_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    if getattr(args, "as_of_batch", None) is not None:
        return live_customers.customers_as_of(
            get_warehouse(spark, args), args.as_of_batch
        )
    if getattr(args, "live", False):
        return live_customers.read_live_customers(get_warehouse(spark, args))
    return get_warehouse(spark, args)["customer_summary"].read()


@command("--input", "--warehouse", optional=["--tz", "--buckets"])
def rebuild_customers(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the customer table from all storefront orders."""
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{args.input}/shop_orders.parquet"
    )
    return {
        "customers": customers.rebuild_customers(
            shop_orders, get_warehouse(spark, args), args.tz
        )
    }


@command(
    "--warehouse",
    one_of=["--input", "--landing"],
    optional=["--tz", "--lease-hours", "--buckets"],
)
def update_customers(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the customer table from complete storefront crawls."""
    responses = read_responses(spark, args)
    warehouse = get_warehouse(spark, args)
    return asdict(
        landed.update_customers(responses, warehouse, args.tz, args.lease_hours)
    )


@command("--input", "--warehouse", optional=["--tz", "--buckets"])
def merge_corrections(spark: SparkSession, args: Namespace) -> dict:
    """Merge new and updated storefront orders into the customer table."""
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{args.input}/shop_orders.parquet"
    )
    customers.merge_corrections(shop_orders, get_warehouse(spark, args), args.tz)
    return {"customers": _read_customers(spark, args).count()}


@command(
    "--warehouse", optional=[*SEARCH_OPTIONS, "--sort-by", "--ascending", "--output"]
)
def list_customers(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the stored customers matching a search, in the requested sort order."""
    matched_df = _read_customers(spark, args).filter(
        CustomerSearch(args.view, args.tier, args.search).matches()
    )
    sorted_df = sort_customers(
        matched_df, args.sort_by or VIEWS[args.view], descending=not args.ascending
    )
    return export_or_show(drop_internal_columns(sorted_df), args)


@command("--warehouse", optional=["--live"])
def index_customers(spark: SparkSession, args: Namespace) -> dict:
    """Build the search index for the stored customers."""
    index = customer_index.CustomerIndex.build(
        _read_customers(spark, args), get_warehouse(spark, args)
    )
    return {"customers": index.entries.count(), "grams": index.grams.count()}


@command(
    "--warehouse", one_of=["--searches", "--texts"], optional=["--totals", "--output"]
)
def look_up_customers(spark: SparkSession, args: Namespace) -> dict:
    """Run a batch of searches against the customer index and show or export the results."""
    index = customer_index.CustomerIndex.stored(get_warehouse(spark, args))
    if args.searches:
        searches = spark.read.parquet(args.searches)
    else:
        searches = spark.tvf.explode(lit(args.texts)).toDF("search_text")
    return export_or_show(
        (
            index.totals(searches)
            if args.totals
            else drop_internal_columns(index.matches(searches))
        ),
        args,
    )


@command("--warehouse", "--output", optional=["--live"])
def write_dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Write the stored customers' summary metrics and tier lists as HTML."""
    documents = customers.write_dashboard(_read_customers(spark, args), args.output)
    return {
        "folder": f"{args.output}/{customers.DASHBOARD_EXPORT}",
        "documents": documents.count(),
    }


@command("--warehouse", "--output", optional=SEARCH_OPTIONS)
def export_customers_csv(spark: SparkSession, args: Namespace) -> dict:
    """Export the stored customers matching a search as CSV."""
    search = CustomerSearch(args.view, args.tier, args.search)
    exported_df = customers.export_customers_csv(
        _read_customers(spark, args), args.output, search
    )
    return {
        "folder": f"{args.output}/{customers.CSV_EXPORT}",
        "customers": exported_df.count(),
    }


@command("--output", one_of=["--input", "--landing"], optional=["--run-time", "--tz"])
def export_customers_json(spark: SparkSession, args: Namespace) -> dict:
    """Export customers from the storefront API responses as JSON lines."""
    exported_df = landed.export_customers_json(
        read_responses(spark, args), args.output, args.run_time or now(args), args.tz
    )
    return {
        "folder": f"{args.output}/{landed.JSON_EXPORT}",
        "customers": exported_df.count(),
    }


# --- Product sales ----------------------------------------------------------------------------------------------------


@command(
    "--warehouse",
    one_of=["--input", "--csv", "--xlsx"],
    optional=["--single-line", "--grain"],
)
def load_sales(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the sales table with order lines from spreadsheet exports."""
    warehouse = get_warehouse(spark, args)
    if args.xlsx:
        return asdict(
            sales.load_workbooks(read_workbook_files(spark, args.xlsx), warehouse)
        )
    if args.csv:
        return asdict(
            sales.load_exports(
                read_csv_exports(spark, args.csv, not args.single_line), warehouse
            )
        )
    export_rows = spark.read.schema(table_schema("export_rows")).parquet(
        f"{args.input}/export_rows.parquet"
    )
    return asdict(sales.load_exports(export_rows, warehouse))


@command("--input", "--warehouse", optional=["--grain"])
def import_sales(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the sales table with already typed order lines."""
    warehouse = get_warehouse(spark, args)
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{args.input}/stored_sales.parquet"
    )
    sales.overwrite_product_sales(stored_sales, warehouse)
    return {"stored": sales.read_product_sales(warehouse).count()}


@command("--input", "--warehouse", optional=["--grain"])
def refresh_sales(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the extracted dates in the sales table."""
    warehouse = get_warehouse(spark, args)
    oms_orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{args.input}/oms_orders.parquet"
    )
    sales.refresh_sales(oms_orders, warehouse)
    return {"stored": sales.read_product_sales(warehouse).count()}


@command("--warehouse", optional=["--year", "--season", "--limit", "--output"])
def top_products(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the top-selling products from the stored sales table."""
    lines = sales.read_product_sales(get_warehouse(spark, args), args.year)
    return export_or_show(
        products.top_products(lines, args.limit, season=args.season), args
    )


@command("--warehouse", optional=["--keywords", "--output"])
def sales_trend(spark: SparkSession, args: Namespace) -> dict:
    """Show or export monthly units and orders from the stored sales table."""
    trend = products.monthly_trend(
        sales.read_product_sales(get_warehouse(spark, args)), args.keywords
    )
    return export_or_show(trend.orderBy("keyword", "yearmonth"), args)


@command("--warehouse")
def summarize_sales(spark: SparkSession, args: Namespace) -> dict:
    """Refresh the summaries for dates that have changed in the sales table."""
    return {"renewed": sales_summaries.refresh_summaries(get_warehouse(spark, args))}


@command("--warehouse", optional=["--from", "--to", "--year", "--season", "--products"])
def sales_totals(spark: SparkSession, args: Namespace) -> dict:
    """Report a period's units, revenue and exact distinct order count from the summaries, for some or all products."""
    period = args.first, args.last, args.year, args.season
    return (
        sales_summaries.sales_totals(get_warehouse(spark, args), *period, args.products)
        .first()
        .asDict()
    )


@command(
    "--warehouse",
    optional=["--from", "--to", "--year", "--season", "--limit", "--output"],
)
def period_leaders(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the top products per month, season and year in the selected period, from the summaries."""
    rankings = sales_summaries.period_leaders(
        _read_period_summaries(spark, args), args.limit
    )
    return export_or_show(rankings.orderBy(desc("period"), "rank"), args)


@command(
    "--warehouse",
    optional=[
        "--keywords",
        "--keyword-table",
        "--from",
        "--to",
        "--year",
        "--season",
        "--output",
    ],
)
def keyword_trends(spark: SparkSession, args: Namespace) -> dict:
    """Show or export monthly sales per product keyword, using the summaries and the product name index."""
    if args.keyword_table:
        keywords = spark.read.parquet(args.keyword_table)
    else:
        keywords = spark.tvf.explode(lit(args.keywords)).toDF("keyword")
    index = product_index.ProductIndex.renew(get_warehouse(spark, args))
    trends = product_index.keyword_trends(
        _read_period_summaries(spark, args), index, keywords
    )
    return export_or_show(trends.orderBy("keyword", "yearmonth"), args)


@command(
    "--warehouse",
    optional=[
        "--products",
        "--limit",
        "--from",
        "--to",
        "--year",
        "--season",
        "--output",
    ],
)
def attach_rates(spark: SparkSession, args: Namespace) -> dict:
    """Show or export attach rates for the given products (default: the top sellers) in the selected period."""
    summaries = _read_period_summaries(spark, args)
    anchor_products = args.products or sales_summaries.get_top_product_names(
        summaries, args.limit
    )
    rates = sales_summaries.attach_rates(summaries, anchor_products)
    return export_or_show(
        rates.orderBy("anchor", desc("shared_orders"), "product"), args
    )


def _read_period_summaries(spark: SparkSession, args: Namespace) -> DataFrame:
    summaries = get_warehouse(spark, args)["sales_summaries"]
    return sales_summaries.read_period(
        summaries, args.first, args.last, args.year, args.season
    )


@command("--warehouse", "--products", optional=["--year", "--season", "--output"])
def product_seasons(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the given products' sales by year, season and option, without a full scan of the sales table."""
    totals = sales_summaries.product_seasons(
        get_warehouse(spark, args), args.products, args.year, args.season
    )
    return export_or_show(totals, args)


@command("--warehouse", "--output")
def write_sales_report(spark: SparkSession, args: Namespace) -> dict:
    """Export the all-time and yearly top products, and the units per month, as CSV."""
    return products.write_sales_report(
        sales.read_product_sales(get_warehouse(spark, args)), args.output
    )


# --- Order management -------------------------------------------------------------------------------------------------

SOURCES = ("--input", "--landing")


def _read_orders(
    spark: SparkSession, args: Namespace, item_fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    if args.landing:
        return extract_desk_orders(
            read_landed_pages(spark, args.landing), args.max_pages
        )
    if args.max_pages is not None:
        raise UsageError(
            "--max-pages needs --landing, since extracted orders have no pages"
        )
    return spark.read.schema(oms_schema(item_fields)).parquet(
        f"{args.input}/oms_orders.parquet"
    )


def _summarize_export(export: orders.LineExport) -> dict:
    return {"folder": export.folder, "orders": export.orders, "lines": export.lines}


@command(
    "--output",
    one_of=SOURCES,
    optional=["--from", "--to", "--tab", "--max-pages", "--tz"],
)
def export_order_lines(spark: SparkSession, args: Namespace) -> dict:
    """Export order lines as JSON lines. Both dates default to yesterday."""
    start_date = args.first or yesterday(args)
    end_date = args.last or yesterday(args)
    return _summarize_export(
        orders.export_order_lines(
            _read_orders(spark, args), args.output, start_date, end_date, args.tab
        )
    )


@command("--output", one_of=SOURCES, optional=["--from", "--to", "--max-pages"])
def export_picking_list(spark: SparkSession, args: Namespace) -> dict:
    """Export the order lines awaiting shipment as CSV."""
    return _summarize_export(
        orders.export_picking_list(
            _read_orders(spark, args), args.output, args.first, args.last
        )
    )


@command("--warehouse", one_of=SOURCES, optional=["--max-pages"])
def refresh_backlog(spark: SparkSession, args: Namespace) -> dict:
    """Store the shipping backlog's size and top product families for the chat bot."""
    oms_orders = _read_orders(spark, args, ["prod_name", "qty"])
    return {
        "families": orders.refresh_backlog(
            oms_orders, get_warehouse(spark, args)
        ).count()
    }


@command("--input", "--warehouse", optional=["--buckets"])
def merge_statuses(spark: SparkSession, args: Namespace) -> dict:
    """Merge extracts into the order status history."""
    warehouse = get_warehouse(spark, args)
    oms_orders = spark.read.schema(table_schema("oms_orders")).parquet(
        f"{args.input}/oms_orders.parquet"
    )
    status_history.merge_statuses(oms_orders, warehouse)
    return {"spells": warehouse["order_status_history"].read().count()}


@command("--warehouse", "--extract", optional=["--output"])
def list_statuses(spark: SparkSession, args: Namespace) -> dict:
    """Show or export every order's status as of the given extract."""
    history = get_warehouse(spark, args)["order_status_history"].read()
    return export_or_show(
        status_history.get_statuses_as_of(history, args.extract), args
    )


@command(one_of=SOURCES, optional=["--max-pages", "--output"])
def list_memos(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the orders that have an active staff memo."""
    return export_or_show(
        orders.memo_order_details(_read_orders(spark, args, list(OMS_ITEM_TYPES))), args
    )


@command("--input", "--output", optional=["--run-time", "--from", "--to", "--tz"])
def publish_exports(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the customer and order-line exports that a dashboard loads. Both dates default to yesterday."""
    start_date = args.first or yesterday(args)
    end_date = args.last or yesterday(args)
    landed.publish_exports(
        spark,
        args.input,
        args.output,
        args.run_time or now(args),
        start_date,
        end_date,
        args.tz,
    )
    # Safe to collect: one row per export.
    return dict(
        landed.published_totals(spark, args.output)
        .select("location", "records")
        .collect()
    )


# --- Daily metrics, commentary and reports ----------------------------------------------------------------------------


def _read_daily_tables(spark: SparkSession, args: Namespace) -> reports.DailyTables:
    if args.input:
        return reports.DailyTables.computed(spark, args.input, args.day, args.tz)
    return reports.DailyTables.stored(get_warehouse(spark, args), args.day)


@command(
    "--input",
    "--warehouse",
    "--output",
    optional=["--day", "--model", "--tz", "--grain"],
)
def run_morning(spark: SparkSession, args: Namespace) -> dict:
    """Load one day (default: yesterday), refresh its sales lines, and write its commentary, report and digest."""
    day = args.day or yesterday(args)
    return asdict(
        briefing.run_morning(
            args.input,
            get_warehouse(spark, args),
            args.output,
            day,
            args.model,
            args.tz,
        )
    )


@command("--input", "--warehouse", optional=["--day", "--tz", "--grain"])
def run_daily(spark: SparkSession, args: Namespace) -> dict:
    """Store the stats, campaigns, competitor lists and analyses for one or all report dates."""
    sources = daily.DailySources.read(spark, args.input)
    written = daily.run_daily(sources, get_warehouse(spark, args), args.day, args.tz)
    return {"written": written, "missing": sources.missing()}


@command(
    "--warehouse",
    one_of=["--input", "--landing"],
    optional=["--day", "--tz", "--grain"],
)
def run_landed_days(spark: SparkSession, args: Namespace) -> dict:
    """Store the stats and campaigns for one or all report dates from complete ad and storefront crawls."""
    return asdict(
        landed.run_landed_days(
            read_responses(spark, args), get_warehouse(spark, args), args.day, args.tz
        )
    )


@command("--input", "--warehouse", optional=["--tz"])
def backfill_days(spark: SparkSession, args: Namespace) -> dict:
    """Backfill shop metrics for dates that the daily job missed."""
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{args.input}/shop_orders.parquet"
    )
    return {
        "added": daily.backfill_daily_stats(
            shop_orders, get_warehouse(spark, args), args.tz
        )
    }


@command("--warehouse", "--model", optional=["--input", "--day", "--tz"])
def write_commentary(spark: SparkSession, args: Namespace) -> dict:
    """Generate language model commentary for new or changed dates, from the stored tables or --input."""
    prompts = briefing.daily_prompts(_read_daily_tables(spark, args))
    return asdict(
        briefing.write_commentary(prompts, args.model, get_warehouse(spark, args))
    )


@command("--input", "--warehouse")
def salvage_commentary(spark: SparkSession, args: Namespace) -> dict:
    """Store the analyses, including content recovered from truncated model replies."""
    replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{args.input}/model_replies.parquet"
    )
    return salvage.store_salvaged_analyses(replies, get_warehouse(spark, args))


@command("--warehouse", optional=["--output"])
def list_days(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the closed and open days maintained by follow --table closed_days, with their late orders."""
    return export_or_show(
        day_closing.read_daily_totals(get_warehouse(spark, args)).orderBy(
            desc("order_date")
        ),
        args,
    )


@command("--warehouse", optional=["--tz", "--output"])
def list_restatements(spark: SparkSession, args: Namespace) -> dict:
    """Show or export late orders by booking date, with the restated totals of the affected closed days."""
    restatements = day_closing.read_restatements(get_warehouse(spark, args), args.tz)
    return export_or_show(restatements.orderBy(desc("booked_on"), "order_date"), args)


@command("--warehouse", optional=["--output"])
def list_reruns(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the days with orders that waited in vain for a run, as follow --table unreported_orders finds."""
    rerun_days = rerun_alerts.read_days_to_rerun(get_warehouse(spark, args))
    return export_or_show(rerun_days.orderBy(desc("report_date")), args)


@command("--output", one_of=["--input", "--warehouse"], optional=["--day", "--tz"])
def write_reports(spark: SparkSession, args: Namespace) -> dict:
    """Write the HTML report for one or all report dates."""
    documents = reports.write_reports(_read_daily_tables(spark, args), args.output)
    return {
        "folder": f"{args.output}/{reports.REPORTS_EXPORT}",
        "documents": documents.count(),
    }


@command("--output", one_of=["--input", "--warehouse"], optional=["--day", "--tz"])
def export_digests(spark: SparkSession, args: Namespace) -> dict:
    """Export the messenger digest for one or all report dates as JSON lines."""
    digests = reports.export_digests(_read_daily_tables(spark, args), args.output)
    return {
        "folder": f"{args.output}/{reports.DIGESTS_EXPORT}",
        "digests": digests.count(),
    }


# --- Chat -------------------------------------------------------------------------------------------------------------


@command("--input", "--warehouse", optional=["--rules"])
def route_chat(spark: SparkSession, args: Namespace) -> dict:
    """Store each chat request's route and intent, and log the blocked senders."""
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{args.input}/chat_messages.parquet"
    )
    allowed_users = spark.read.schema(table_schema("allowed_users")).parquet(
        f"{args.input}/allowed_users.parquet"
    )
    questions = routed_questions(messages, allowed_users, args.rules)
    return {"messages": chat.route_chat(questions, get_warehouse(spark, args)).count()}


@command("--input", "--rule-table", optional=["--output"])
def label_chat(spark: SparkSession, args: Namespace) -> dict:
    """Show or export every logged question with its matching keywords and label from a rule table."""
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{args.input}/chat_messages.parquet"
    )
    questions = chat.extract_messages(chat.deduplicate_messages(messages))
    return export_or_show(
        keyword_rules.label_by_keywords(questions, spark.read.parquet(args.rule_table)),
        args,
    )


@command(
    "--input", "--warehouse", optional=["--as-asked", "--rules", "--model", "--tz"]
)
def answer_chat(spark: SparkSession, args: Namespace) -> dict:
    """Answer allowed users' logged questions from the stored tables and store the replies."""
    warehouse = get_warehouse(spark, args)
    replies = chat_replies.answer_chat(
        spark, args.input, warehouse, args.model, args.as_asked, args.rules, args.tz
    )
    return {"replies": replies.count()}


@command("--input", "--warehouse", "--model", optional=["--rules", "--tz", "--output"])
def answer_open_questions(spark: SparkSession, args: Namespace) -> dict:
    """Answer logged open-ended questions with a language model, and show or export its replies."""
    warehouse = get_warehouse(spark, args)
    open_questions.store_contexts(spark, args.input, warehouse, args.rules, args.tz)
    call_stats = open_questions.ask_open_questions(warehouse, args.model)
    return asdict(call_stats) | export_or_show(
        open_questions.load_open_answers(warehouse), args
    )


@command("--warehouse", "--questions", optional=["--rules", "--model", "--tz"])
def ask(spark: SparkSession, args: Namespace) -> dict:
    """Classify each given question's intent and answer it from the stored tables."""
    warehouse = get_warehouse(spark, args)
    replies = chat_replies.answer_questions(
        warehouse, args.questions, now(args), args.model, args.rules, args.tz
    )
    # Safe to collect: one row per question on the command line.
    rows = sorted(
        replies.select(
            "message_id", "utterance", "intent", "outcome", "reply"
        ).collect()
    )
    return {"answers": [row.asDict() for row in rows]}


# --- Ingestion, streaming and table inspection ------------------------------------------------------------------------


@command("--feed", "--warehouse", one_of=["--input", "--landing"])
def ingest_pages(spark: SparkSession, args: Namespace) -> dict:
    """Load one feed's API responses into a typed table and quarantine invalid responses."""
    warehouse = get_warehouse(spark, args)
    ingested_df = ingest.ingest_pages(read_responses(spark, args), args.feed, warehouse)
    return {
        "rows": ingested_df.count(),
        "quarantined": ingest.quarantine_table(warehouse, args.feed).read().count(),
    }


@command("--output", one_of=["--input", "--landing"])
def stage_orders(spark: SparkSession, args: Namespace) -> dict:
    """Stage complete order crawls as the shop_orders and oms_orders tables in a new input directory."""
    return ingest.stage_orders(read_responses(spark, args), args.output)


STREAM_OPTIONS = (
    "--input",
    "--runs-landing",
    "--interval",
    "--files-per-batch",
    "--allowance-hours",
    "--rules",
    "--wait-hours",
)


@command(
    "--table",
    "--landing",
    "--warehouse",
    optional=[*STREAM_OPTIONS, "--tz", "--grain", "--buckets"],
)
def follow(spark: SparkSession, args: Namespace) -> dict:
    """Update a table from a stream of Parquet files. Chat tables also need --input for the allow-list."""
    allowed_users = runs_stream = None
    if args.table in ("ad_shop_days", "unreported_orders"):
        if not args.runs_landing:
            raise UsageError(
                f"following {args.table} needs --runs-landing besides the orders in --landing"
            )
        runs_stream = stream_files(
            spark, args.runs_landing, table_schema("daily_runs"), args.files_per_batch
        )
    if args.table.startswith("chat_"):
        if not args.input:
            raise UsageError(f"following {args.table} needs --input for the allow-list")
        allowed_users = spark.read.schema(table_schema("allowed_users")).parquet(
            f"{args.input}/allowed_users.parquet"
        )
    input_stream = stream_files(
        spark, args.landing, streaming.STREAM_INPUTS[args.table](), args.files_per_batch
    )
    sink_args = get_warehouse(spark, args), args.interval
    query_factories = {
        "daily_shop_stats": lambda: streaming.start_daily_shop_stats_stream(
            input_stream, *sink_args, args.tz
        ),
        "customer_summary": lambda: streaming.start_customers_stream(
            input_stream, *sink_args, args.tz
        ),
        "live_customers": lambda: streaming.start_corrections_stream(
            input_stream, *sink_args, args.tz
        ),
        "closed_days": lambda: streaming.start_day_closing_stream(
            input_stream, *sink_args, args.allowance_hours, args.tz
        ),
        "ad_shop_days": lambda: streaming.start_reconciliation_stream(
            runs_stream, input_stream, *sink_args, args.tz
        ),
        "unreported_orders": lambda: streaming.start_rerun_alerts_stream(
            runs_stream, input_stream, *sink_args, args.wait_hours, args.tz
        ),
        "product_totals": lambda: streaming.start_product_totals_stream(
            input_stream, *sink_args
        ),
        "product_sales": lambda: streaming.start_sales_stream(input_stream, *sink_args),
        "shipping_backlog": lambda: streaming.start_shipping_backlog_stream(
            input_stream, *sink_args
        ),
        "chat_intent_counts": lambda: streaming.start_chat_intents_stream(
            input_stream, allowed_users, *sink_args, args.tz, args.rules
        ),
        "chat_answers": lambda: streaming.start_chat_answers_stream(
            input_stream, allowed_users, *sink_args, args.rules
        ),
    }
    streaming_query = query_factories[args.table]()
    streaming_query.awaitTermination()
    return {
        "table": args.table,
        "last_batch": streaming_query.lastProgress
        and streaming_query.lastProgress["batchId"],
    }


@command("--stored", "--warehouse", optional=["--where", "--output"])
def show_table(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the rows of a stored table."""
    return export_or_show(
        get_warehouse(spark, args)[args.stored].read().filter(args.where), args
    )


@command("--warehouse")
def status(spark: SparkSession, args: Namespace) -> dict:
    """Report the last stored date, the last customer update, and old version directories that can be deleted."""
    warehouse = get_warehouse(spark, args)
    last_day = last_stored_day(warehouse)
    return {
        "last_report_date": last_day and last_day.isoformat(),
        "customer_update": update_log(warehouse).latest(),
        "unused": warehouse.unused_paths(),
    }


@command("--name", "--input", optional=["--set", "--output"])
def query(spark: SparkSession, args: Namespace) -> dict:
    """Show or export the result of a named query."""
    query_fn = named_queries()[args.name]
    query_kwargs = dict(args.set)
    parameters = list(signature(query_fn).parameters)[2:]
    if unknown := sorted(query_kwargs.keys() - parameters):
        raise UsageError(
            f"{args.name} has no parameter {', '.join(unknown)}; it has {', '.join(parameters) or 'none'}"
        )
    return export_or_show(query_fn(spark, args.input, **query_kwargs), args)


# --- Entry point ------------------------------------------------------------------------------------------------------

COMMANDS = [
    member for member in list(globals().values()) if isinstance(member, Command)
]

# These errors are self-explanatory, so only the message is printed. All others propagate with a traceback.
EXPECTED_FAILURES = (
    AlreadyRunning,
    FileExistsError,
    FileNotFoundError,
    NoExports,
    NoRun,
    SettingsChanged,
    UsageError,
)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(
        prog="storetally", description="Back-office analytics for an online shop."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.configure(
            subparsers.add_parser(
                command.name, help=command.summary, description=command.summary
            )
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("storetally").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("storetally")
        .config(map=SPARK_SETTINGS)
        .getOrCreate()
    )
    try:
        result = args.handler(spark, args)
    except EXPECTED_FAILURES as error:
        print(f"storetally: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result, ensure_ascii=False))
    return 0
