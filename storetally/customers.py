"""Build the customer table from storefront orders, merge corrections into it, and search and export it."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    min_by,
    nullifzero,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from storetally import markup
from storetally.columns import (
    SHOP_TIME_ZONE,
    ascii_digits,
    collect_in_order,
    epoch_to_local_date,
    escape_html,
    fixed_decimals,
    grouped,
    blank_to_null,
    null_to_blank,
    null_to_zero,
    render,
    round_exact,
    strip,
)
from storetally.daily import report_invalid_timestamps
from storetally.inputs import table_schema
from storetally.markup import ENTRIES_PER_PAGE
from storetally.scaling import (
    join_lookup,
    latest_per_key,
    materialize_if_large,
    add_row_numbers,
    collect_ordered_lists,
    with_column_evaluated_once,
)
from storetally.shared_sql import CUSTOMERS, build_customer_ctes
from storetally.storage import (
    Warehouse,
    checkpoint,
    materialize,
    read_csv,
    create_scratch_dir,
    write_csv,
    write_documents,
)

log = logging.getLogger(__name__)

# --- Customer tiers and contact details -------------------------------------------------------------------------------


@dataclass(frozen=True)
class Tiers:
    """Labels for consecutive numeric ranges; each limit is the inclusive lower bound of the next tier."""

    labels: tuple[str, ...]
    limits: tuple[int, ...]

    def __post_init__(self) -> None:
        if (
            not self.limits
            or len(self.labels) != len(self.limits) + 1
            or list(self.limits) != sorted(self.limits)
        ):
            raise ValueError(
                "tiers need ascending limits and one more label than limits"
            )

    def label(self, value: Column) -> Column:
        """Return the label of the tier that the value falls in."""
        tier = when(value < self.limits[0], self.labels[0])
        for limit, label in zip(self.limits[1:], self.labels[1:]):
            tier = tier.when(value < limit, label)
        return tier.otherwise(self.labels[-1])


# The shop's tiers by lifetime spend in won, and by number of orders.
AMOUNT_TIERS = Tiers(
    ("10만원미만", "10-20만원", "20-30만원", "30-40만원", "40만원이상"),
    (100_000, 200_000, 300_000, 400_000),
)
COUNT_TIERS = Tiers(("1회", "2회", "3회", "4-5회", "6회이상"), (2, 3, 4, 6))


def amount_tier(total_amount: Column, tiers: Tiers = AMOUNT_TIERS) -> Column:
    """Return a customer's tier by lifetime spend."""
    return tiers.label(total_amount)


def count_tier(order_count: Column, tiers: Tiers = COUNT_TIERS) -> Column:
    """Return a customer's tier by order count."""
    return tiers.label(order_count)


def customer_key(
    phone: Column | str, email: Column | str, member_code: Column | str
) -> Column:
    """Return the first non-empty of three already trimmed contact fields, or null. Preserves case and hyphens."""
    return coalesce(
        blank_to_null(phone), blank_to_null(email), blank_to_null(member_code)
    )


def format_phone(phone: Column | str) -> Column:
    """Format a phone number: 11 digits as 3-4-4, 10 as 3-3-4, other lengths as digits only, and ``-`` if missing."""
    hyphenated = regexp_replace(
        ascii_digits(phone), r"\A(\d{3})(\d{3,4})(\d{4})\z", "$1-$2-$3"
    )
    return when(null_to_blank(phone) == "", "-").otherwise(hyphenated)


# --- Customer aggregation: lifetime value, contact details and tiers --------------------------------------------------

# Maps each contact column to its source field in ``orderer``.
CONTACTS = {
    "name": "name",
    "phone": "call",
    "email": "email",
    "member_code": "member_code",
}
REPEAT_BUYER_ORDERS = 2


def is_paid() -> Column:
    """Return whether an order counts toward customer totals: it has a nonzero payment time and a positive amount."""
    return (col("payment.payment_time") != 0) & (col("payment.payment_amount") > 0)


def orderer_key() -> Column:
    """Return an order's customer key, or null if it has no phone, email or member code."""
    return customer_key(
        strip("orderer.call"), strip("orderer.email"), strip("orderer.member_code")
    )


def order_facts(
    orders: DataFrame, tz: str = SHOP_TIME_ZONE, *extra_cols: Column
) -> DataFrame:
    """Flatten orders into rows with trimmed contacts, a ``paid`` flag, a nullable ``cust_key`` and ``extra_cols``."""
    return with_column_evaluated_once(orders, "cust_key", orderer_key()).select(
        "seq",
        "order_no",
        *(
            strip(null_to_blank(f"orderer.{field}")).alias(name)
            for name, field in CONTACTS.items()
        ),
        col("payment.payment_amount").alias("amount"),
        epoch_to_local_date(col("order_time"), tz).alias("order_date"),
        is_paid().alias("paid"),
        "cust_key",
        *extra_cols,
    )


def purchases(orders: DataFrame, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Return paid orders that have a customer key. Orders are not deduplicated, so one fetched twice counts twice."""
    return (
        order_facts(orders, tz)
        .filter(col("paid") & col("cust_key").isNotNull())
        .drop("paid")
    )


def customer_summary(
    bought: DataFrame,
    amount_tiers: Tiers = AMOUNT_TIERS,
    count_tiers: Tiers = COUNT_TIERS,
) -> DataFrame:
    """Aggregate batch or streaming :func:`purchases` into one row per customer.

    Each contact field takes the first non-empty value in arrival order. All metrics support partial aggregation,
    so a skewed key, such as a shared placeholder phone number, adds only one row per task to the single shuffle.
    """
    totals = bought.groupBy("cust_key").agg(
        *(
            null_to_blank(min_by(name, when(col(name) != "", col("seq")))).alias(name)
            for name in CONTACTS
        ),
        F.sum("amount").alias("total_amount"),
        count("*").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return totals.withColumns(
        {
            "amount_tier": amount_tiers.label(col("total_amount")),
            "count_tier": count_tiers.label(col("order_count")),
        }
    )


def order_sequence(bought: DataFrame) -> DataFrame:
    """Number each customer's purchases in arrival order as ``position``. Scales to any order count per customer."""
    entries = bought.select(
        "cust_key",
        "seq",
        null_to_blank("order_no").alias("order_no"),
        "order_date",
        "amount",
    )
    numbered = add_row_numbers(entries, ["seq"], "position", within=["cust_key"])
    return numbered.select("cust_key", "position", "order_no", "order_date", "amount")


def order_history(bought: DataFrame) -> DataFrame:
    """Collect all of each customer's purchases into one array in arrival order.

    Arrays are sorted in parallel, but each is a single row, so the largest must fit in one task.
    :func:`order_sequence` returns the same history without that limit.
    """
    entry = struct(null_to_blank("order_no").alias("order_no"), "order_date", "amount")
    sums = {"order_count": lit(1), "total_amount": col("amount")}
    return collect_ordered_lists(bought, "cust_key", entry, "seq", "orders", sums)


def tier_distribution(
    customers: DataFrame,
    amount_tiers: Tiers = AMOUNT_TIERS,
    count_tiers: Tiers = COUNT_TIERS,
) -> DataFrame:
    """Return the count and percentage of customers in each spend and order-count tier, including empty tiers."""
    tiers = [
        struct(
            lit(dimension).alias("dimension"),
            lit(tier_no).alias("tier_no"),
            lit(label).alias("tier"),
            count_if(col(f"{dimension}_tier") == label).alias("customers"),
        )
        for dimension, dimension_tiers in {
            "amount": amount_tiers,
            "count": count_tiers,
        }.items()
        for tier_no, label in enumerate(dimension_tiers.labels, 1)
    ]
    counts = customers.agg(array(*tiers).alias("tiers"), count("*").alias("everyone"))
    share = null_to_zero(round_exact(try_divide("customers", "everyone") * 100, 1))
    return (
        counts.select(inline("tiers"), "everyone")
        .withColumn("share", share)
        .drop("everyone")
    )


def headline_figures(
    customers: DataFrame, top_buyer_threshold: int = AMOUNT_TIERS.limits[-1]
) -> DataFrame:
    """Return one row of KPIs: customer count, revenue, floored mean spend, repeat buyers and top buyers."""
    return customers.agg(
        count("*").alias("customers"),
        null_to_zero(F.sum("total_amount")).alias("revenue"),
        null_to_zero(
            call_function("div", F.sum("total_amount"), nullifzero(count("*")))
        ).alias("mean_spend"),
        count_if(col("order_count") >= REPEAT_BUYER_ORDERS).alias("repeat_buyers"),
        count_if(col("total_amount") >= top_buyer_threshold).alias("top_buyers"),
    )


def count_paid_orders(orders: DataFrame) -> DataFrame:
    """Return one row of order counts for the three definitions of "paid", plus paid orders with no customer key."""
    amount = col("payment.payment_amount")
    paid = is_paid()
    paid_without_key = paid & orderer_key().isNull()
    return orders.agg(
        count("*").alias("all_orders"),
        count_if(col("payment.payment_time") > 0).alias("with_payment_time"),
        count_if(amount > 0).alias("with_amount"),
        count_if(paid).alias("paid_orders"),
        null_to_zero(F.sum(when(paid, amount))).alias("paid_amount"),
        count_if(paid_without_key).alias("keyless_orders"),
        null_to_zero(F.sum(when(paid_without_key, amount))).alias("keyless_amount"),
    )


# --- Order versioning: deduplication and incremental updates ----------------------------------------------------------


def keyed_orders(
    orders: DataFrame, tz: str = SHOP_TIME_ZONE, *extra_cols: Column
) -> DataFrame:
    """Return every order version with its ``order_key``; ``cust_key`` is null for unpaid versions.

    Each row without an order number is treated as a distinct order.
    """
    order_key = coalesce(
        render("no:{number}", number=blank_to_null("order_no")), render("seq:{seq}")
    )
    keys = {"order_key": order_key, "cust_key": when(col("paid"), col("cust_key"))}
    return (
        order_facts(orders, tz, *extra_cols).withColumns(keys).drop("order_no", "paid")
    )


def order_versions(orders: DataFrame, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Deduplicate :func:`keyed_orders`, keeping the latest version of each order."""
    return latest_per_key(keyed_orders(orders, tz), ["order_key"], "seq")


def summarize_versions(versions: DataFrame) -> DataFrame:
    """Build the customer table from a set of order versions."""
    return customer_summary(versions.filter(col("cust_key").isNotNull()))


def newer_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming versions that insert or update an order, with the previous customer key as ``former_key``.

    Stored orders are semi-joined to the incoming batch first, so a small batch never shuffles the whole table.
    """
    existing = stored.join(incoming, "order_key", "left_semi").select(
        "order_key", col("seq").alias("stored_seq"), col("cust_key").alias("former_key")
    )
    is_newer = col("stored_seq").isNull() | (col("seq") > col("stored_seq"))
    return (
        incoming.join(existing, "order_key", "left").filter(is_newer).drop("stored_seq")
    )


def recompute_affected_customers(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Recompute the summary of customers affected by ``updates``; those left with no orders get null metrics."""
    keys = updates.select(explode(array("cust_key", "former_key")).alias("cust_key"))
    affected_keys = materialize_if_large(keys.dropna().distinct())
    affected_orders = join_lookup(
        stored, affected_keys, ["cust_key"], "order_key", "left_semi"
    )
    current = affected_orders.join(updates, "order_key", "left_anti").unionByName(
        updates.drop("former_key")
    )
    return affected_keys.join(summarize_versions(current), "cust_key", "left")


# --- Customer list: filtering, searching, sorting and ranking ---------------------------------------------------------

# Maps each list view to its sort column.
VIEWS = {"amount": "total_amount", "count": "order_count"}
SORTABLE = (
    "name",
    "phone",
    "email",
    "total_amount",
    "order_count",
    "first_order",
    "last_order",
)


@dataclass(frozen=True)
class CustomerSearch:
    """Search criteria: a list view, one of its tiers (``None`` for all) and a name, email or phone substring."""

    view: str = "amount"
    tier: str | None = None
    text: str = ""

    def __post_init__(self) -> None:
        if self.view not in VIEWS:
            raise ValueError(
                f"the view must be one of {', '.join(VIEWS)}, not {self.view!r}"
            )

    @property
    def tier_column(self) -> str:
        """The name of this view's tier column."""
        return f"{self.view}_tier"

    def matches(self) -> Column:
        """Build the filter condition for this search. Text matching is literal and case-insensitive."""
        condition = (
            lit(True) if self.tier is None else col(self.tier_column) == self.tier
        )
        if self.text:
            text = self.text.lower()
            condition &= (
                lower("name").contains(text)
                | lower("email").contains(text)
                | col("phone").contains(text)
            )
        return condition


def customer_sort_order(*sort_keys: Column) -> list[Column]:
    """Return a deterministic sort order: ``sort_keys``, then spend descending and customer key as tiebreakers."""
    return [*sort_keys, desc("total_amount"), asc("cust_key")]


def sort_customers(
    customers: DataFrame, by: str | None = None, descending: bool = True
) -> DataFrame:
    """Sort customers on the optional ``by`` column, treating nulls as lowest, then by spend descending."""
    sort_keys = [] if by is None else [desc(by) if descending else asc(by)]
    return customers.orderBy(*customer_sort_order(*sort_keys))


def drop_internal_columns(customers: DataFrame) -> DataFrame:
    """Drop the internal identifier columns."""
    return customers.drop("cust_key", "member_code")


def rank_customers(customers: DataFrame) -> DataFrame:
    """Add each customer's ``rank`` by lifetime spend as the first column."""
    return add_row_numbers(customers, customer_sort_order()).select(
        "rank", *customers.columns
    )


def with_positions(customers: DataFrame, orders: Mapping[str, Column]) -> DataFrame:
    """Add a row number column for each named sort order in ``orders``."""
    for name, sort_key in orders.items():
        customers = add_row_numbers(customers, customer_sort_order(sort_key), name)
    return customers


def search_customers(
    customers: DataFrame, searches: Sequence[CustomerSearch], keep: Sequence[str] = ()
) -> DataFrame:
    """Run several searches in one pass and rank the matches of each; ``search_no`` is the 1-based search index.

    Each result has the customer's contact details and totals, plus any columns named in ``keep``.
    """
    match_exprs = (
        when(
            search.matches(),
            struct(
                lit(search_no).alias("search_no"),
                col(VIEWS[search.view]).alias("figure"),
            ),
        )
        for search_no, search in enumerate(searches, 1)
    )
    output_cols = [
        "cust_key",
        "name",
        format_phone("phone").alias("phone_display"),
        "email",
        "total_amount",
        "order_count",
    ]
    matches = customers.withColumn("hit", explode(array(*match_exprs))).filter(
        isnotnull("hit")
    )
    matches = matches.select("hit.*", *output_cols, *keep)
    ranked = add_row_numbers(
        matches, customer_sort_order(desc("figure")), within=["search_no"]
    )
    return ranked.select(
        "search_no", "rank", *matches.drop("search_no", "figure").columns
    )


# --- Dashboard: overview page and per-tier customer lists -------------------------------------------------------------

OVERVIEW_FILE = "index.html"
ORDER_DATES = ("first_order", "last_order")
TIER_LISTS = [
    *(CustomerSearch("amount", tier) for tier in AMOUNT_TIERS.labels),
    *(CustomerSearch("count", tier) for tier in COUNT_TIERS.labels),
]
VIEW_TITLES = {"amount": "누적 금액 구간", "count": "구매 횟수 구간"}

KPI_CELLS = {
    "고객": "{customers}명",
    "매출": "₩{revenue}",
    "고객당 평균": "₩{mean_spend}",
    "재구매 고객": "{repeat_buyers}명",
    "우수 고객": "{top_buyers}명",
}
TIER_CELLS = {"구간": "{name}", "고객": "{customers}명", "비중": "{share}%"}
CUSTOMER_CELLS = {
    "순위": "{rank}",
    "이름": "{name}",
    "전화번호": "{phone_display}",
    "이메일": "{email}",
    "누적 금액": "₩{total_amount}",
    "구매": "{order_count}회",
    "첫 구매": "{first_order}",
    "최근 구매": "{last_order}",
}


def dashboard_documents(
    customers: DataFrame, entries_per_page: int = ENTRIES_PER_PAGE
) -> DataFrame:
    """Render the overview and tier pages as (``file_name``, ``tier``, ``page``, ``customers``, ``document``) rows.

    Every customer is listed twice, in their spend tier and in their order-count tier. Each tier is ranked in
    parallel and paginated, so no group is larger than one page. ``customers`` is scanned several
    times, so pass a materialized table.
    """
    tiers = checkpoint(tier_distribution(customers))
    pages = _tier_pages(customers, tiers, entries_per_page)
    return pages.unionByName(_overview(customers, tiers), allowMissingColumns=True)


def _list_stem() -> Column:
    return render("{dimension}_{tier_no}")


def _overview(customers: DataFrame, tiers: DataFrame) -> DataFrame:
    link = render(
        '<a href="{file}">{tier}</a>', file=markup.page_filename(_list_stem(), lit(1))
    )
    row = render(
        markup.render_table_row(TIER_CELLS.values()),
        name=when(col("customers") > 0, link).otherwise(col("tier")),
        customers=grouped("customers"),
        share=fixed_decimals("share", 1),
    )

    def render_tier_table(view: str) -> Column:
        rows = array_join(
            collect_in_order(when(col("dimension") == view, row), "tier_no"), "\n"
        )
        return render(markup.table(VIEW_TITLES[view], TIER_CELLS, "{rows}"), rows=rows)

    kpis = headline_figures(customers)
    kpi_table = render(
        markup.render_metrics_table("요약", KPI_CELLS),
        **{name: grouped(name) for name in kpis.columns},
    )
    tier_tables = tiers.agg(concat(*map(render_tier_table, VIEW_TITLES))).scalar()
    return kpis.select(
        lit(OVERVIEW_FILE).alias("file_name"),
        lit(1).alias("page"),
        "customers",
        markup.document(lit("고객 현황"), kpi_table, tier_tables).alias("document"),
    )


def _tier_pages(
    customers: DataFrame, tiers: DataFrame, entries_per_page: int
) -> DataFrame:
    row = render(
        markup.render_table_row(CUSTOMER_CELLS.values()),
        **{name: escape_html(name) for name in ("name", "email")},
        **{name: grouped(name) for name in ("rank", "total_amount", "order_count")},
        **{name: coalesce(col(name).cast("string"), lit("-")) for name in ORDER_DATES},
    )
    tier = get(lit([search.tier for search in TIER_LISTS]), col("search_no") - 1)
    ranked = search_customers(customers, TIER_LISTS, keep=ORDER_DATES).withColumn(
        "tier", tier
    )
    # ``tiers`` has one row per tier, so it is safe to broadcast.
    pages = markup.paginate({"listed": (ranked, row)}, "tier", entries_per_page).join(
        broadcast(tiers), "tier"
    )

    page = col("page")
    document = markup.document(
        render("{tier} 고객"),
        lit(f'<p><a href="{OVERVIEW_FILE}">고객 현황</a></p>'),
        render(markup.table("{page}쪽", CUSTOMER_CELLS, "{listed_html}")),
        markup.next_page_link(
            _list_stem(), page, ceil(col("customers") / entries_per_page)
        ),
    )
    return pages.select(
        markup.page_filename(_list_stem(), page).alias("file_name"),
        "tier",
        "page",
        col("listed").alias("customers"),
        document.alias("document"),
    )


# --- Customer table maintenance and exports ---------------------------------------------------------------------------

CSV_EXPORT = "customers.csv"
DASHBOARD_EXPORT = "dashboard"

# Maps each exported column to its CSV header.
CSV_HEADINGS = {
    "name": "이름",
    "phone": "전화번호",
    "email": "이메일",
    "total_amount": "누적금액(원)",
    "order_count": "구매횟수",
    "first_order": "첫구매일",
    "last_order": "최근구매일",
    "tier": "구간",
}


def rebuild_customers(
    orders: DataFrame, warehouse: Warehouse, tz: str = SHOP_TIME_ZONE
) -> int:
    """Overwrite ``customer_summary`` with the summary of all orders and return its row count."""
    table = warehouse["customer_summary"]
    table.replace(customer_summary(purchases(orders, tz)))
    report_invalid_timestamps(orders)
    row_count = table.read().count()
    log.info("customer_summary holds %d customers", row_count)
    return row_count


def merge_corrections(
    orders: DataFrame, warehouse: Warehouse, tz: str = SHOP_TIME_ZONE
) -> None:
    """Merge new and updated orders into ``customer_summary``, rewriting only the affected customers.

    ``order_versions`` stores each order's latest version; the first merge builds both tables from scratch.
    It is written last for idempotency: a rerun redoes an interrupted merge and is a no-op after a completed one.
    """
    summary = warehouse["customer_summary"]
    versions = warehouse["order_versions"]
    incoming = order_versions(orders, tz)
    if not versions.exists():
        with versions.replacing(incoming) as staged:
            summary.replace(summarize_versions(staged))
        return

    stored = versions.read()
    updates = materialize(newer_versions(stored, materialize(incoming)))
    if not updates.isEmpty():
        summary.upsert(
            recompute_affected_customers(stored, updates),
            delete_when=col("order_count").isNull(),
        )
        versions.upsert(updates.drop("former_key"))


def export_customers_csv(
    customers: DataFrame, output: str, search: CustomerSearch | None = None
) -> DataFrame:
    """Export customers matching ``search`` (all by default) to CSV, highest spend first, and read the export back."""
    search = search or CustomerSearch()
    matches = sort_customers(customers.filter(search.matches()))
    rows = matches.withColumnRenamed(search.tier_column, "tier").select(*CSV_HEADINGS)
    export_dir = write_csv(rows, output, CSV_EXPORT, list(CSV_HEADINGS.values()))
    log.info("customers exported to %s", export_dir)
    return read_csv(customers.sparkSession, export_dir, rows.schema)


def write_dashboard(customers: DataFrame, output: str) -> DataFrame:
    """Write the HTML dashboard for a materialized customer table and return the documents with their file names."""
    documents = checkpoint(dashboard_documents(customers))
    log.info(
        "dashboard written to %s", write_documents(documents, output, DASHBOARD_EXPORT)
    )
    return documents


# --- Named queries ----------------------------------------------------------------------------------------------------

SAVED_SEARCHES = (
    CustomerSearch("amount", text="김"),
    CustomerSearch("amount", "40만원이상", "MARNO"),
    CustomerSearch("count", "1회", "-12"),
    CustomerSearch("count", "6회이상"),
)
FIRST_LOAD_END = datetime(2025, 4, 1, tzinfo=UTC)


def customer_summary_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer table from all orders: contact details, lifetime spend, first and last purchase, tiers.

    One row per customer, read back from the stored table. It is the source for lists, exports and the dashboard.
    """
    warehouse = Warehouse.temporary(spark)
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    rebuild_customers(shop_orders, warehouse)
    return warehouse["customer_summary"].read()


def customer_corrections_merge(
    spark: SparkSession, data_dir: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Load orders fetched before ``first_load_end``, then merge the rest, counting only each order's latest version.

    One row per customer. A refund or a corrected phone number arrives as a new version of an existing order,
    which a full rebuild would count twice.
    """
    orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    warehouse = Warehouse.temporary(spark)
    merge_corrections(orders.filter(col("fetched_at") < first_load_end), warehouse)
    merge_corrections(orders.filter(col("fetched_at") >= first_load_end), warehouse)
    return warehouse["customer_summary"].read()


def customer_csv_export(
    spark: SparkSession, data_dir: str, search: CustomerSearch | None = None
) -> DataFrame:
    """Export the customer list as CSV for spreadsheets and read it back.

    One row per matching customer. The internal key is omitted, so duplicate rows are possible.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    return export_customers_csv(customers, create_scratch_dir(spark, "export"), search)


def customer_dashboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer table and write its dashboard: an overview and paginated lists for each tier.

    One row per HTML file. The files are static, so staff can open them in a browser without a server.
    """
    return write_dashboard(
        customer_summary_rebuild(spark, data_dir), create_scratch_dir(spark, "export")
    )


def payment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders under each definition of "paid", and paid orders with no customer key.

    One row, used to reconcile customer totals with daily revenue.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    return count_paid_orders(shop_orders)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's paid orders as an array in arrival order.

    One row per customer, for a detail page. Arrays are never truncated, so the largest must fit in one task.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    return order_history(paid_orders)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's paid orders as numbered rows, for histories too large for a single array.

    One row per paid order. Numbering stays parallel under skew, even if one customer has a third of all orders.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    return order_sequence(paid_orders)


def customer_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of customers across spend tiers and order-count tiers.

    One row per tier, including empty tiers, so charts always show the same categories.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    return tier_distribution(customers)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for the customer base.

    One row: customers, revenue, mean spend, repeat buyers and top buyers, all 0 if there are no customers.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    return headline_figures(customers)


def customer_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[CustomerSearch] = SAVED_SEARCHES,
) -> DataFrame:
    """Search customers by tier and by name, phone or email substring, and rank the matches.

    One row per search and match, ranked by the view's sort column, with the phone number formatted for display.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    return search_customers(customers, searches)


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime spend.

    One row per customer, as shown in the customer list. Ties are broken by customer key, so ranks are unique.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    return drop_internal_columns(rank_customers(customers))


def customer_sorted_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by order count, by recency and by name.

    One row per customer. The precomputed ranks allow pagination in any of these sort orders without re-sorting.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    projected = customers.select(
        "cust_key", "name", "total_amount", "order_count", "last_order"
    )
    return with_positions(
        projected,
        {
            "count_rank": desc("order_count"),
            "recency_rank": desc("last_order"),
            "name_rank": asc("name"),
        },
    )


# --- Reference queries in DuckDB SQL, used by the tests to verify results ---------------------------------------------

CUSTOMER_SUMMARY_REBUILD = f"WITH {CUSTOMERS} SELECT * FROM customers"

CUSTOMER_CORRECTIONS_MERGE = f"""
WITH latest AS (
    SELECT * FROM shop_orders QUALIFY coalesce(order_no, '') = '' OR seq = max(seq) OVER (PARTITION BY order_no)
), {build_customer_ctes("latest")}
SELECT * FROM customers"""

CUSTOMER_CSV_EXPORT = f"""
WITH {CUSTOMERS}
SELECT name, phone, email, total_amount, order_count, first_order, last_order, amount_tier AS tier FROM customers"""

PAYMENT_COVERAGE = f"""
WITH {CUSTOMERS}
SELECT count(*) AS all_orders,
    count(*) FILTER (payment.payment_time > 0) AS with_payment_time,
    count(*) FILTER (payment.payment_amount > 0) AS with_amount,
    (SELECT count(*) FROM paid) AS paid_orders,
    (SELECT coalesce(sum(amount), 0)::BIGINT FROM paid) AS paid_amount,
    (SELECT count(*) FROM paid ANTI JOIN purchases USING (seq)) AS keyless_orders,
    (SELECT coalesce(sum(amount), 0)::BIGINT FROM paid ANTI JOIN purchases USING (seq)) AS keyless_amount
FROM shop_orders"""

CUSTOMER_ORDER_HISTORY = f"""
WITH {CUSTOMERS}
SELECT cust_key, count(*) AS order_count, sum(amount)::BIGINT AS total_amount,
    list(struct_pack(order_no := coalesce(order_no, ''), order_date, amount) ORDER BY seq) AS orders
FROM purchases GROUP BY cust_key"""

CUSTOMER_ORDER_SEQUENCE = f"""
WITH {CUSTOMERS}
SELECT cust_key, row_number() OVER (PARTITION BY cust_key ORDER BY seq) AS position,
    coalesce(order_no, '') AS order_no, order_date, amount
FROM purchases"""

CUSTOMER_TIER_DISTRIBUTION = f"""
WITH {CUSTOMERS}, tiers AS (
    SELECT 'amount' AS dimension, unnest([1, 2, 3, 4, 5]) AS tier_no,
        unnest(['10만원미만', '10-20만원', '20-30만원', '30-40만원', '40만원이상']) AS tier
    UNION ALL SELECT 'count', unnest([1, 2, 3, 4, 5]), unnest(['1회', '2회', '3회', '4-5회', '6회이상'])
)
SELECT dimension, tier_no, tier, count(cust_key) AS customers,
    printf('%.1f', count(cust_key) / greatest((SELECT count(*) FROM customers), 1) * 100)::DOUBLE AS share
FROM tiers LEFT JOIN customers ON tier IN (amount_tier, count_tier) GROUP BY dimension, tier_no, tier"""

CUSTOMER_KPIS = f"""
WITH {CUSTOMERS}
SELECT count(*) AS customers, coalesce(sum(total_amount), 0)::BIGINT AS revenue,
    coalesce(sum(total_amount) // nullif(count(*), 0), 0)::BIGINT AS mean_spend,
    count(*) FILTER (order_count >= 2) AS repeat_buyers, count(*) FILTER (total_amount >= 400000) AS top_buyers
FROM customers"""

CUSTOMER_SEARCH = f"""
WITH {CUSTOMERS}, searches(search_no, tier, text) AS (
    VALUES (1, NULL, '김'), (2, '40만원이상', 'marno'), (3, '1회', '-12'), (4, '6회이상', '')
), hits AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM searches JOIN customers ON (tier IS NULL OR tier IN (amount_tier, count_tier))
        AND (contains(lower(name), text) OR contains(lower(email), text) OR contains(phone, text))
)
SELECT search_no,
    row_number() OVER (PARTITION BY search_no ORDER BY if(search_no > 2, order_count, 0) DESC, total_amount DESC,
        cust_key)
        AS rank,
    cust_key, name,
    CASE WHEN phone = '' THEN '-'
        WHEN length(digits) = 11 THEN concat_ws('-', digits[1:3], digits[4:7], digits[8:11])
        WHEN length(digits) = 10 THEN concat_ws('-', digits[1:3], digits[4:6], digits[7:10])
        ELSE digits END AS phone_display,
    email, total_amount, order_count
FROM hits"""

CUSTOMER_SPEND_RANKING = f"""
WITH {CUSTOMERS}
SELECT row_number() OVER (ORDER BY total_amount DESC, cust_key) AS rank, * EXCLUDE (cust_key, member_code)
FROM customers"""

CUSTOMER_SORTED_VIEWS = f"""
WITH {CUSTOMERS}
SELECT cust_key, name, total_amount, order_count, last_order,
    row_number() OVER (ORDER BY order_count DESC, total_amount DESC, cust_key) AS count_rank,
    row_number() OVER (ORDER BY last_order DESC NULLS LAST, total_amount DESC, cust_key) AS recency_rank,
    row_number() OVER (ORDER BY name, total_amount DESC, cust_key) AS name_rank
FROM customers"""
