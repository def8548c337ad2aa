"""An incrementally maintained customer table that retracts an order's contribution when it is refunded or edited.

Streaming state holds the latest version of each order. A newer version emits up to two ledger entries: a retraction
for the old version's customer and an addition for the new version's customer. Sums and counts are updated from the
entries alone. A customer's first contact details and first and last order dates are not invertible aggregates, so if
one came from a retracted version, the customer is recomputed from only the ledger batches that contain their entries.
Every spend tier change is logged so that benefits can be granted or revoked immediately. The ledger also supports
point-in-time reconstruction of the table as of any earlier batch.
"""

from collections.abc import Iterator
from functools import reduce
from operator import or_

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storetally.columns import SHOP_TIME_ZONE, local_date, null_to_blank, null_to_zero
from storetally.customers import (
    CONTACTS,
    amount_tier,
    count_tier,
    customer_summary,
    keyed_orders,
)
from storetally.inputs import table_schema
from storetally.scaling import join_lookup, latest_per_key, push_down_key_filter
from storetally.shared_sql import AMOUNT_TIER, CUSTOMERS
from storetally.storage import BatchedTable, Warehouse, temporary_table

# --- From order versions to ledger entries ----------------------------------------------------------------------------

PURCHASE = {
    "cust_key": "string",
    "seq": "bigint",
    **dict.fromkeys(CONTACTS, "string"),
    "amount": "bigint",
    "order_date": "date",
}
PAGE_STATE = "order_keys array<string>, seqs array<bigint>, purchases array<string>"


def order_changes(orders: DataFrame, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Convert a stream of order versions to ledger entries: an ``order_key``, a ``sign`` of 1 or -1, and a purchase.

    The version with the highest ``seq`` takes precedence, regardless of arrival order. An unpaid version, or one with
    no customer, only retracts the previous version. Updates can arrive arbitrarily late, so the state never expires.
    """
    purchase = (
        when(isnotnull("cust_key"), to_json(struct(*PURCHASE)))
        .otherwise("")
        .alias("purchase")
    )
    # Consecutive orders arrive together, so bucket keys by all but the last two digits to share a call and a state row.
    bucket_key = regexp_replace("order_key", r"[0-9]{1,2}\z", "").alias("page")
    versions = keyed_orders(orders, tz).select(bucket_key, "order_key", "seq", purchase)

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deduplicate each Arrow batch, keeping the latest version of each order."""
        for batch in batches:
            by_order = (
                pa.table(batch)
                .sort_by("seq")
                .group_by(["page", "order_key"], use_threads=False)
            )
            latest = by_order.aggregate([("seq", "last"), ("purchase", "last")])
            yield from latest.rename_columns(batch.schema.names).to_batches()

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        order_state = (
            {key: (seq, payload) for key, seq, payload in zip(*state.get)}
            if state.exists
            else {}
        )
        updates = {}
        for pdf in pdf_iter:
            for key, seq, payload in zip(
                pdf["order_key"], pdf["seq"].tolist(), pdf["purchase"]
            ):
                current = updates.get(key) or order_state.get(key)
                if not current or seq > current[0]:
                    updates[key] = seq, payload
        if not updates:
            return
        entries = [
            (key, -1, order_state[key][1]) for key in updates if key in order_state
        ]
        entries += [(key, 1, payload) for key, (_, payload) in updates.items()]
        order_state |= updates
        state.update((list(order_state), *map(list, zip(*order_state.values()))))
        yield pd.DataFrame(entries, columns=["order_key", "sign", "purchase"])

    buckets = versions.mapInArrow(keep_latest, versions.schema.toNullable()).groupBy(
        "page"
    )
    schema = "order_key string, sign int, purchase string"
    entries = buckets.applyInPandasWithState(
        update_state, schema, PAGE_STATE, "update", GroupStateTimeout.NoTimeout
    )
    decoded = from_json("purchase", ", ".join(map(" ".join, PURCHASE.items())))
    return entries.where(col("purchase") != "").select(
        "order_key", "sign", inline(array(decoded))
    )


def active_ledger_entries(ledger: DataFrame) -> DataFrame:
    """Return the ledger additions that have not been retracted: one row per active order, with its ``batch``."""
    versions = ledger.groupBy("order_key", *PURCHASE).agg(
        F.sum("sign").alias("sign"), F.min("batch").alias("batch")
    )
    return versions.where(col("sign") > 0)


# --- From ledger entries to customers ---------------------------------------------------------------------------------

# Value origins in tie-break order: an addition confirms a value, and a retraction invalidates the stored one.
ADDED, RETRACTED, STORED = 0, 1, 2
# Maps each contact field to the column holding the seq of its source order.
CONTACT_SOURCES = {name: f"{name}_seq" for name in CONTACTS}


def apply_ledger_entries(
    entries: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Apply ledger entries to stored customer rows in a single aggregation that avoids skew from hot keys.

    Totals and tiers are always correct. ``needs_recount`` is set if a contact or date came from a retracted version.
    ``from_amount`` is the stored total, or null for a new customer. ``batches`` lists the ledger batches to read when
    recomputing the customer; it has at most one ID per batch, regardless of the customer's order count.
    """
    inputs = entries.select(
        "cust_key",
        when(col("sign") > 0, ADDED).otherwise(RETRACTED).alias("origin"),
        *CONTACTS,
        *(
            when(col(name) != "", col("seq")).alias(seq_col)
            for name, seq_col in CONTACT_SOURCES.items()
        ),
        (col("sign") * col("amount")).alias("total_amount"),
        col("sign").cast("bigint").alias("order_count"),
        *(col("order_date").alias(name) for name in ("first_order", "last_order")),
        "batch",
        lit(None).cast("array<bigint>").alias("batches"),
    )
    if stored is not None:
        inputs = inputs.union(
            stored.withColumns({"origin": lit(STORED), "batch": lit(None)}).select(
                *inputs.columns
            )
        )

    def min_by_rank(name: str, rank: Column) -> Column:
        return F.min(
            when(
                rank.isNotNull(),
                struct(rank.alias("rank"), "origin", col(name).alias("value")),
            )
        )

    ranks = {name: col(seq_col) for name, seq_col in CONTACT_SOURCES.items()}
    ranks |= {
        "first_order": unix_date("first_order"),
        "last_order": -unix_date("last_order"),
    }
    totals = inputs.groupBy("cust_key").agg(
        *(min_by_rank(name, rank).alias(name) for name, rank in ranks.items()),
        *(F.sum(name).alias(name) for name in ("total_amount", "order_count")),
        F.sum(when(col("origin") == STORED, col("total_amount"))).alias("from_amount"),
        sort_array(
            array_union(flatten(collect_list("batches")), collect_set("batch"))
        ).alias("batches"),
    )
    has_retracted_source = reduce(
        or_, (col(name)["origin"].eqNullSafe(RETRACTED) for name in ranks)
    )
    return totals.select(
        "cust_key",
        *(null_to_blank(f"{name}.value").alias(name) for name in CONTACTS),
        "total_amount",
        "order_count",
        *(col(name)["value"].alias(name) for name in ("first_order", "last_order")),
        amount_tier(col("total_amount")).alias("amount_tier"),
        count_tier(col("order_count")).alias("count_tier"),
        *(
            col(name)["rank"].alias(seq_col)
            for name, seq_col in CONTACT_SOURCES.items()
        ),
        "batches",
        (has_retracted_source & (col("order_count") > 0)).alias("needs_recount"),
        "from_amount",
    )


def recompute_customers(stale_customers: DataFrame, ledger: BatchedTable) -> DataFrame:
    """Rebuild customers with :func:`apply_ledger_entries`, reading only the batches that contain their entries."""
    # Safe to collect: one ID per batch, bounded by the number of ledger directories.
    batch_ids = {
        batch
        for (batch,) in stale_customers.select(explode("batches")).distinct().collect()
    }
    if not batch_ids:
        return stale_customers
    keys = stale_customers.select("cust_key")
    entries = join_lookup(
        push_down_key_filter(ledger.read_batches(batch_ids), keys),
        keys,
        ["cust_key"],
        "seq",
        "left_semi",
    )
    return apply_ledger_entries(active_ledger_entries(entries))


def detect_tier_changes(
    updated_customers: DataFrame, *time_cols: Column | str
) -> DataFrame:
    """Label spend tier changes in :func:`apply_ledger_entries` output as ``joined``, ``up``, ``down`` or ``left``.

    Customers whose tier is unchanged are omitted. Before joining, and once no paid orders remain, a customer has a null
    tier and an amount of 0. Each row starts with ``time_cols``, which identify when the change happened.
    """
    before = col("from_amount")
    after = col("total_amount")
    from_tier = when(before.isNotNull(), amount_tier(before))
    to_tier = when(col("order_count") > 0, col("amount_tier"))
    move = (
        when(before.isNull(), "joined")
        .when(to_tier.isNull(), "left")
        .when(after > before, "up")
        .otherwise("down")
    )
    return updated_customers.where(~from_tier.eqNullSafe(to_tier)).select(
        *time_cols,
        "cust_key",
        move.alias("move"),
        from_tier.alias("from_tier"),
        to_tier.alias("to_tier"),
        null_to_zero(before).alias("from_amount"),
        after.alias("to_amount"),
    )


def apply_order_changes(changes: DataFrame, batch: int, warehouse: Warehouse) -> None:
    """Append a batch of :func:`order_changes` to ``order_ledger`` and upsert its customers into ``live_customers``.

    The output of :func:`detect_tier_changes` is appended to ``tier_changes``. Each table commits the batch ID with its
    rows, so replaying a batch is idempotent. Customers are written last because tier changes depend on their old rows.
    """
    ledger = warehouse["order_ledger"]
    table = warehouse["live_customers"]
    batch_col = lit(batch).cast("bigint").alias("batch")
    with temporary_table(changes.select(batch_col, "*")) as entries:
        ledger.append(entries, batch)
        if table.has_batch(batch):
            return
        with temporary_table(
            apply_ledger_entries(
                entries, table.matching(entries) if table.exists() else None
            )
        ) as updated:
            warehouse["tier_changes"].append(
                detect_tier_changes(updated, batch_col), batch
            )
            recomputed = recompute_customers(
                updated.where(col("needs_recount")), ledger
            )
            customers = (
                updated.where(~col("needs_recount"))
                .union(recomputed)
                .drop("needs_recount", "from_amount")
            )
            table.upsert(customers, delete_when=col("order_count") == 0, batch=batch)


def read_live_customers(warehouse: Warehouse) -> DataFrame:
    """Read the live customer table with the same columns as ``customer_summary``."""
    return warehouse["live_customers"].read().drop("batches", *CONTACT_SOURCES.values())


def customers_as_of(warehouse: Warehouse, batch: int) -> DataFrame:
    """Reconstruct the live table from the ledger up to and including ``batch``, such as one from ``tier_changes``.

    This does not read old table versions, so it still works after they have been cleaned up.
    """
    return customer_summary(
        active_ledger_entries(warehouse["order_ledger"].read_batches(range(batch + 1)))
    )


# --- Backfilling tier changes without replaying the stream ------------------------------------------------------------


def daily_ledger_entries(orders: DataFrame, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Return the signed purchases that :func:`order_changes` would emit with one batch per local fetch ``day``.

    Versions are first deduplicated to one per order and day, so each window partition is bounded by the number of days.
    """
    versions = keyed_orders(orders, tz, local_date("fetched_at", tz).alias("day"))
    purchase = struct("seq", "cust_key", "amount").alias("purchase")
    daily_latest = latest_per_key(
        versions.select("order_key", "day", purchase),
        ["order_key", "day"],
        "purchase.seq",
    )

    prior_days_window = (
        Window.partitionBy("order_key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = daily_latest.withColumn(
        "known", F.max("purchase").over(prior_days_window)
    )
    updates = with_previous.where(
        isnull("known") | (col("purchase.seq") > col("known.seq"))
    )
    entries = array(
        col("purchase").withField("sign", lit(1)),
        col("known").withField("sign", lit(-1)),
    )
    return updates.select("day", inline(entries)).where(isnotnull("cust_key"))


def daily_tier_changes(entries: DataFrame) -> DataFrame:
    """Run :func:`detect_tier_changes` on end-of-day running totals of :func:`daily_ledger_entries`.

    A purchase refunded on the same ``day`` causes no tier change. Entries are partially aggregated before the shuffle.
    """
    changes = entries.groupBy("cust_key", "day").agg(
        F.sum(col("sign") * col("amount")).alias("amount"),
        F.sum("sign").alias("orders"),
    )
    window = (
        Window.partitionBy("cust_key")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        "total_amount": F.sum("amount").over(window),
        "order_count": F.sum("orders").over(window),
    }
    from_amount = when(
        col("order_count") > col("orders"), col("total_amount") - col("amount")
    )
    tier_cols = {
        "from_amount": from_amount,
        "amount_tier": amount_tier(col("total_amount")),
    }
    return detect_tier_changes(
        changes.withColumns(running_totals).withColumns(tier_cols), "day"
    )


def customer_tier_changes(
    spark: SparkSession, data_dir: str, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """List each day on which a customer joined, left, or moved up or down a spend tier, including refunds and edits.

    This reconstructs the live table's tier change log for the period before its stream started.
    """
    orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    return daily_tier_changes(daily_ledger_entries(orders, tz))


# --- DuckDB reference query used by the tests -------------------------------------------------------------------------

CUSTOMER_TIER_CHANGES = f"""
WITH {CUSTOMERS}, fetches AS (
    SELECT seq, order_no, (make_timestamp(epoch_us(fetched_at)) + INTERVAL 9 HOUR)::DATE AS day FROM shop_orders
), spells AS (
    SELECT own.seq, cust_key, amount, own.day AS since, min(newer.day) AS until
    FROM purchases JOIN fetches own USING (seq)
    LEFT JOIN fetches newer ON newer.order_no = nullif(own.order_no, '') AND newer.seq > own.seq
    GROUP BY ALL
), totals AS (
    SELECT cust_key, day, sum(amount) FILTER (since <= day AND coalesce(day < until, true))::BIGINT AS total
    FROM (SELECT DISTINCT cust_key, unnest([since, until]) AS day FROM spells) JOIN spells USING (cust_key)
    WHERE day IS NOT NULL GROUP BY ALL
), tiers AS (
    SELECT *, if(total IS NULL, NULL, {AMOUNT_TIER.format("total")}) AS tier FROM totals
), steps AS (
    SELECT day, cust_key, lag(tier) OVER days AS from_tier, tier AS to_tier,
        coalesce(lag(total) OVER days, 0) AS from_amount, coalesce(total, 0) AS to_amount
    FROM tiers WINDOW days AS (PARTITION BY cust_key ORDER BY day)
)
SELECT day, cust_key,
    CASE WHEN from_tier IS NULL THEN 'joined' WHEN to_tier IS NULL THEN 'left'
        WHEN to_amount > from_amount THEN 'up' ELSE 'down' END AS move,
    from_tier, to_tier, from_amount, to_amount
FROM steps WHERE from_tier IS DISTINCT FROM to_tier"""
