"""Audit log of order changes after ingestion, such as refunds, repricing and reassignment to another customer.

The customer tables do not retain superseded versions, so this log explains why a customer's total decreased.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from storetally.columns import SHOP_TIME_ZONE
from storetally.customers import CONTACTS, order_facts
from storetally.inputs import table_schema
from storetally.scaling import join_lookup, add_row_numbers
from storetally.shared_sql import shop_date, trim
from storetally.storage import materialize


def classify_edit(before: Column, after: Column) -> Column:
    """Return the highest-priority change between two purchase versions, or null if the customer table is unaffected."""

    def has_changed(*fields: str) -> Column:
        return ~struct(*(before[field] for field in fields)).eqNullSafe(
            struct(*(after[field] for field in fields))
        )

    had_customer = before["cust_key"].isNotNull()
    has_customer = after["cust_key"].isNotNull()
    return (
        when(~has_customer, when(had_customer, "withdrawn"))
        .when(~had_customer, "added")
        .when(has_changed("cust_key"), "moved")
        .when(has_changed("amount"), "repriced")
        .when(has_changed("order_date"), "redated")
        .when(has_changed(*CONTACTS), "contacts")
    )


def order_edits(orders: DataFrame, tz: str = SHOP_TIME_ZONE) -> DataFrame:
    """Return one row per order version that changes customer data relative to the previous version by ``seq``.

    ``kind`` is ``withdrawn`` (refunded, or contact details removed), ``added`` (the reverse), ``moved`` (to another
    customer), ``repriced``, ``redated`` or ``contacts``. Versions that are unpaid or have no customer get a null key
    and an amount of 0. Rows without an order number are excluded. Consecutive versions are paired by a self-join on
    row number rather than a window, so this scales to any number of versions per order.
    """
    keyed_orders = orders.filter(col("order_no") != "")
    duplicate_keys = materialize(
        keyed_orders.groupBy("order_no").count().filter(col("count") > 1)
    )
    facts = order_facts(
        join_lookup(
            keyed_orders,
            duplicate_keys,
            ["order_no"],
            "seq",
            "left_semi",
            frequency="count",
        ),
        tz,
    )

    cust_key = when(col("paid"), col("cust_key"))
    amount = when(cust_key.isNotNull(), col("amount")).otherwise(0)
    purchase = struct(
        cust_key.alias("cust_key"), amount.alias("amount"), "order_date", *CONTACTS
    )
    purchases = materialize(facts.select("order_no", "seq", purchase.alias("after")))
    versions = add_row_numbers(purchases, ["order_no", "seq"], "position")
    previous_versions = versions.select(
        "order_no",
        (col("position") + 1).alias("position"),
        col("after").alias("before"),
    )

    before, after = col("before"), col("after")
    edits = versions.join(previous_versions, ["order_no", "position"]).select(
        "order_no",
        "seq",
        classify_edit(before, after).alias("kind"),
        before["cust_key"].alias("from_cust_key"),
        after["cust_key"].alias("to_cust_key"),
        before["amount"].alias("from_amount"),
        after["amount"].alias("to_amount"),
    )
    return edits.filter(isnotnull("kind"))


# --- Named queries ----------------------------------------------------------------------------------------------------


def order_edit_log(
    spark: SparkSession, data_dir: str, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """List every refund and edit that changed customer data, with the customer and amount before and after."""
    return order_edits(
        spark.read.schema(table_schema("shop_orders")).parquet(
            f"{data_dir}/shop_orders.parquet"
        ),
        tz,
    )


# --- DuckDB reference query used by the tests -------------------------------------------------------------------------

_CONTACTS = ", ".join(
    trim(f"coalesce(orderer.{field}, '')") for field in CONTACTS.values()
)

ORDER_EDIT_LOG = f"""
WITH versions AS (
    SELECT order_no, seq, [{_CONTACTS}] AS contacts, {shop_date("order_time")} AS day,
        if(payment.payment_time <> 0 AND payment.payment_amount > 0, [c FOR c IN contacts[2:] IF c <> ''][1], NULL)
            AS to_cust_key,
        if(to_cust_key IS NULL, 0, payment.payment_amount) AS to_amount
    FROM shop_orders WHERE order_no <> ''
), edits AS (
    SELECT *, lag(to_cust_key) OVER history AS from_cust_key, lag(to_amount) OVER history AS from_amount,
        lag(day) OVER history AS from_day, lag(contacts) OVER history AS from_contacts
    FROM versions WINDOW history AS (PARTITION BY order_no ORDER BY seq)
)
SELECT order_no, seq,
    CASE WHEN to_cust_key IS NULL THEN 'withdrawn' WHEN from_cust_key IS NULL THEN 'added'
        WHEN from_cust_key <> to_cust_key THEN 'moved' WHEN from_amount <> to_amount THEN 'repriced'
        WHEN from_day IS DISTINCT FROM day THEN 'redated' WHEN from_contacts <> contacts THEN 'contacts' END AS kind,
    from_cust_key, to_cust_key, from_amount, to_amount
FROM edits WHERE from_amount + to_amount > 0 AND kind IS NOT NULL"""
