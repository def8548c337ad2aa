"""Customer analytics: trends, identity resolution, approximate aggregates and Spark ML models."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    log1p,
    lower,
    percentile_approx,
    posexplode,
    stddev_pop,
    substring,
    trunc,
    unix_date,
    when,
)

from storetally.ads import account_metrics
from storetally.columns import (
    ascii_digits,
    month_label,
    month_number,
    null_to_blank,
    null_to_zero,
    rounded_ratio,
    year_month,
)
from storetally.customers import amount_tier, customer_summary, purchases
from storetally.inputs import latest_runs, oms_schema, table_schema
from storetally.orders import product_lines
from storetally.products import ranking_order
from storetally.scaling import (
    connected_components,
    join_lookup,
    latest_per_key,
    materialize_if_large,
    top_n_per_group,
)
from storetally.shared_sql import (
    AMOUNT_TIER,
    CURRENT_ORDERS,
    CUSTOMERS,
    RUNS,
    amount_per_unit,
)
from storetally.storage import Warehouse, materialize

# --- Customer trends over time ----------------------------------------------------------------------------------------
# Purchases are pre-aggregated by customer and period, so each customer's window partition has at most one row per
# calendar period, regardless of order count.

NEW_CUSTOMER = "new"


def tier_migration(bought: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate customer counts and added spend by spend tier at ``cutoff`` and current spend tier."""
    customer_spend = bought.groupBy("cust_key").agg(
        F.sum(when(col("order_date") <= cutoff, col("amount"))).alias("earlier"),
        F.sum("amount").alias("total"),
    )
    prior_spend = col("earlier")
    total_spend = col("total")
    return customer_spend.groupBy(
        when(prior_spend.isNull(), NEW_CUSTOMER)
        .otherwise(amount_tier(prior_spend))
        .alias("from_tier"),
        amount_tier(total_spend).alias("to_tier"),
    ).agg(
        count("*").alias("customers"),
        F.sum(total_spend - null_to_zero(prior_spend)).alias("added_amount"),
    )


def cohort_retention(bought: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    customer_months = (
        bought.groupBy("cust_key", month_number("order_date").alias("month"))
        .agg(count("*").alias("orders"), F.sum("amount").alias("amount"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("cust_key")))
        .filter(col("month").isNotNull())
    )
    cohorts = customer_months.groupBy(
        "first_month", (col("month") - col("first_month")).alias("months_after")
    ).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        F.sum("amount").alias("revenue"),
    )
    # Every cohort member is active in the first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return cohorts.select(
        month_label(col("first_month")).alias("cohort"),
        "months_after",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        "revenue",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def acquisition_cost(bought: DataFrame, daily_ad_metrics: DataFrame) -> DataFrame:
    """Compute daily ad ``spend`` per new customer, with counts and revenue for new and returning customers."""
    visits = bought.groupBy("cust_key", col("order_date").alias("report_date")).agg(
        F.sum("amount").alias("amount")
    )
    visits = visits.withColumn(
        "new",
        col("report_date") == F.min("report_date").over(Window.partitionBy("cust_key")),
    )
    is_new = col("new")
    daily_buyers = visits.groupBy("report_date").agg(
        count_if(is_new).alias("new_customers"),
        count_if(~is_new).alias("returning_customers"),
        F.sum(when(is_new, col("amount"))).alias("new_revenue"),
        F.sum(when(~is_new, col("amount"))).alias("returning_revenue"),
    )
    daily_totals = (
        daily_ad_metrics.select("report_date", "spend")
        .join(daily_buyers, "report_date", "left")
        .fillna(0)
    )
    return daily_totals.withColumn(
        "cost_per_new_customer", rounded_ratio(col("spend"), col("new_customers"))
    )


def best_sellers_by_tier(
    bought: DataFrame, lines: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products by quantity for each spend tier.

    ``bought`` comes from :func:`~.customers.purchases` and ``lines`` from :func:`~.orders.product_lines`.
    The storefront supplies the customer and the order management system supplies the line items. Each order is
    attributed to the customer on its latest paid row. Orders missing from either source are excluded.
    """
    tiers = materialize_if_large(
        customer_summary(bought).select("cust_key", "amount_tier", "order_count")
    )
    keyed_orders = bought.filter(col("order_no") != "").select(
        "order_no", "seq", "cust_key"
    )
    buyers = latest_per_key(keyed_orders, ["order_no"], "seq")
    tiered_lines = join_lookup(
        lines.join(buyers, "order_no"),
        tiers,
        ["cust_key"],
        "order_no",
        frequency="order_count",
    )
    totals = tiered_lines.groupBy("amount_tier", "product").agg(
        F.sum("qty").alias("total_qty")
    )
    return top_n_per_group(totals, ["amount_tier"], ranking_order(), limit)


# --- Identity resolution: link one person's orders across customer keys -----------------------------------------------

IDENTIFIERS = ["phone", "email", "member_code"]
PROFILE = ["cust_key", *IDENTIFIERS]


def identity_groups(bought: DataFrame) -> DataFrame:
    """Group purchases linked directly or transitively by a shared phone, email or member code.

    Phones are normalized to digits and emails to lowercase; all-zero placeholder phones are ignored.
    Each purchase gets its group's minimum ``seq`` as ``group_id``, along with the group's totals. Purchases with
    identical contact details are aggregated into one profile, so the graph has a node per profile, not per order.
    """
    digits = when(col("phone").rlike("[1-9]"), ascii_digits("phone"))
    normalized = bought.withColumns(
        {"phone": null_to_blank(digits), "email": lower("email")}
    ).select("seq", "amount", *PROFILE)
    profiles = materialize(
        normalized.groupBy(*PROFILE).agg(
            F.min("seq").alias("node"),
            count("*").alias("orders"),
            F.sum("amount").alias("amount"),
        )
    ).filter(concat(*IDENTIFIERS) != "")

    components = connected_components(_links(profiles))
    linked_profiles = profiles.drop(*IDENTIFIERS).join(components, "node")
    groups = linked_profiles.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.sum("orders").alias("group_orders"),
        F.sum("amount").alias("group_amount"),
        count_distinct("cust_key").alias("group_keys"),
        count("*").alias("members"),
    )
    node_groups = join_lookup(
        components,
        materialize_if_large(groups),
        ["component"],
        "node",
        frequency="members",
    )
    # Unlinked profiles default to singleton groups.
    defaults = {
        "group_id": "node",
        "group_orders": "orders",
        "group_amount": "amount",
        "group_keys": lit(1),
    }
    profile_groups = profiles.join(node_groups, "node", "left").select(
        *PROFILE,
        "orders",
        *(coalesce(name, default).alias(name) for name, default in defaults.items()),
    )
    return join_lookup(
        normalized,
        materialize_if_large(profile_groups),
        PROFILE,
        "seq",
        frequency="orders",
    ).select("seq", "cust_key", *defaults)


def _links(profiles: DataFrame) -> DataFrame:
    """Build edges from each profile to the lowest node sharing an identifier, using a star to avoid all-pairs edges."""
    identifiers = profiles.unpivot("node", IDENTIFIERS, "kind", "value").filter(
        col("value") != ""
    )
    min_nodes = identifiers.groupBy("kind", "value").agg(
        F.min("node").alias("a"), count("*").alias("holders")
    )
    shared_identifiers = materialize_if_large(min_nodes.filter(col("holders") > 1))
    edges = join_lookup(
        identifiers, shared_identifiers, ["kind", "value"], "node", frequency="holders"
    )
    return edges.select("a", col("node").alias("b"))


# --- Approximate aggregates, where exact results would need memory that grows with the data ---------------------------

ALL = "all"
# 2^16 registers: at most 64 KiB per sketch, with a standard error of 0.4%.
BUYER_SKETCH_BITS = 16
PERCENTS = (10, 25, 50, 75, 90, 99)


def monthly_buyer_summaries(bought: DataFrame) -> DataFrame:
    """Compute the exact order count and revenue, and a HyperLogLog sketch of buyers, for each ``month``."""
    summaries = bought.groupBy(trunc("order_date", "month").alias("month")).agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("revenue"),
        hll_sketch_agg("cust_key", BUYER_SKETCH_BITS).alias("buyers"),
    )
    return summaries.dropna(subset=["month"]).withColumn("month", year_month("month"))


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up monthly summaries by month, year and ``all`` without rescanning the orders."""
    period = explode(array("month", substring("month", 1, 4), lit(ALL)))
    return (
        summaries.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyer_estimate"),
        )
    )


def spend_quantiles(
    customers: DataFrame, percentiles: Sequence[int] = PERCENTS, accuracy: int = 2_000
) -> DataFrame:
    """Estimate lifetime spend percentiles for ``all`` and each order-count tier, within 1/``accuracy`` rank error."""
    amounts = percentile_approx(
        "total_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    segments = customers.rollup("count_tier").agg(
        count("*").alias("customers"), amounts.alias("amounts")
    )
    return segments.select("*", posexplode("amounts")).select(
        coalesce("count_tier", lit(ALL)).alias("segment"),
        get(lit(list(percentiles)), "pos").alias("percent"),
        "customers",
        col("col").alias("amount"),
    )


# --- Repeat purchase prediction ---------------------------------------------------------------------------------------

HORIZON_DAYS = 90
RECENT_DAYS = 90


def customer_histories(
    bought: DataFrame, cutoffs: list[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build customer features as of each ``cutoff``, with a ``bought_again`` label for purchases within the horizon."""
    visits = bought.groupBy("cust_key", "order_date").agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    age_days = datediff("cutoff", "order_date")
    is_historical = age_days >= 0
    histories = (
        visits.withColumn("cutoff", explode(lit(cutoffs)))
        .filter(age_days >= -horizon_days)
        .groupBy("cutoff", "cust_key")
        .agg(
            F.sum(when(is_historical, col("orders"))).alias("order_count"),
            F.sum(when(is_historical, col("amount"))).alias("total_amount"),
            F.min(when(is_historical, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            count_if(is_historical).alias("buying_days"),
            count_if(is_historical & (age_days < RECENT_DAYS)).alias(
                "recent_buying_days"
            ),
            bool_or(~is_historical).alias("bought_again"),
        )
    )
    return histories.filter(col("buying_days") > 0)


def _feature_columns() -> list[Column]:
    """Return feature expressions for recency, frequency, order value and tenure.

    Frequency counts purchase days rather than rows, so re-ingested orders do not inflate it.
    Log transforms limit the influence of very large accounts on the fit.
    """
    avg_order_value = col("total_amount") / col("order_count")
    log_inputs = (
        "days_since_last",
        "buying_days",
        "recent_buying_days",
        avg_order_value,
        "days_since_first",
    )
    return [col("days_since_last") / 365, *map(log1p, log_inputs)]


def fit_repeat_model(histories: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over history rows.

    Fall back to the observed rate if only one class is present, or to 0.5 if there is no training data.
    """
    label = col("bought_again").cast("double")
    positive_rate = histories.agg(avg(label)).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return lit(0.5 if positive_rate is None else positive_rate)

    features = {f"x{i}": feature for i, feature in enumerate(_feature_columns())}
    training_data = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(histories.withColumns({**features, "label": label}))
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_data)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features.values(), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_repeat_buyers(
    bought: DataFrame, train_at: date, score_at: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Train as of ``train_at`` and predict each customer's repeat purchase ``probability`` as of ``score_at``."""
    if train_at + timedelta(days=horizon_days) > score_at:
        raise ValueError("the training outcomes must be known by the scoring date")
    histories = materialize(
        customer_histories(bought, [train_at, score_at], horizon_days)
    )
    probability = fit_repeat_model(histories.filter(col("cutoff") == train_at))
    return histories.filter(col("cutoff") == score_at).select(
        "cust_key",
        "order_count",
        "total_amount",
        "days_since_last",
        "bought_again",
        probability.alias("probability"),
    )


# --- Customer segmentation by recency, frequency and monetary value (RFM) ---------------------------------------------


def cluster_customers(
    customers: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``cluster`` to each customer with a dated order.

    The features are log spend, log order count and days before the shop's latest order, all standardized.
    """
    dated_customers = materialize(
        customers.select(
            "cust_key", "total_amount", "order_count", "last_order"
        ).dropna()
    )
    features = {
        "spend": log("total_amount"),
        "orders": log("order_count"),
        "recency": -unix_date("last_order"),
    }
    stats = dated_customers.agg(
        F.max("last_order").alias("latest"),
        *(
            array(avg(feature), stddev_pop(feature)).alias(name)
            for name, feature in features.items()
        ),
    ).first()

    rfm = dated_customers.withColumn(
        "recency_days", datediff(lit(stats.latest).cast("date"), "last_order")
    )
    output_columns = ["cust_key", "total_amount", "order_count", "recency_days"]
    if stats.latest is None:
        return rfm.select(*output_columns, lit(0).alias("cluster"))

    standardized = {
        name: (feature - stats[name][0]) / (stats[name][1] or 1.0)
        for name, feature in features.items()
    }
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(rfm.withColumns(standardized))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(assembled)
    return model.transform(assembled).select(*output_columns, "cluster")


# --- Named queries ----------------------------------------------------------------------------------------------------

YEAR_END = date(2024, 12, 31)
QUARTER_END = date(2025, 3, 31)


def customer_tier_migration(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Report customer migration between spend tiers since ``cutoff``.

    One row per tier pair, with spend since the cutoff. Customers with no purchases by then have ``from_tier`` ``new``.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    return tier_migration(paid_orders, cutoff)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of first-time buyers.

    One row per cohort and month with at least one purchase. Shows whether repeat purchasing improves over time.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    return cohort_retention(paid_orders)


def customer_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ad spend per new customer and revenue from new and returning customers.

    One row per report date. A customer counts as new on the date of their first order.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    paid_orders = purchases(shop_orders)
    daily_ad_metrics = account_metrics(latest_runs(daily_runs))
    return acquisition_cost(paid_orders, daily_ad_metrics)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by linking orders that share a phone, email or member code.

    One row per paid order, with its identity group's totals. Merges duplicate customers caused by a changed phone
    number or a missing hyphen.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    return identity_groups(paid_orders)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly HyperLogLog sketches and use them to estimate distinct buyers by month, by year and overall.

    One row per period. Distinct counts are not additive across months, but sketches can be merged.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    table = Warehouse.temporary(spark)["monthly_buyers"]
    table.upsert(monthly_buyer_summaries(paid_orders))
    return buyers_by_period(table.read())


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime spend percentiles to check the tier thresholds.

    One row per percentile, overall and for each order-count tier. Amounts are observed values, not interpolated.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    return spend_quantiles(customers)


def repeat_buyer_model(
    spark: SparkSession,
    data_dir: str,
    train_at: date = YEAR_END,
    score_at: date = QUARTER_END,
) -> DataFrame:
    """Return each customer's predicted 90-day repeat purchase probability and the actual outcome.

    One row per customer as of ``score_at``. The model is trained on customers as of ``train_at`` and uses no orders
    after ``score_at``.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    return score_repeat_buyers(paid_orders, train_at, score_at)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five k-means clusters.

    One row per customer with a dated order. Unlike tiers, clusters also account for purchase recency.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    customers = customer_summary(purchases(shop_orders))
    return cluster_customers(customers)


def tier_best_sellers(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank the best-selling products in each customer spend tier.

    One row per tier and rank. Used to choose offers for a tier that has been exported for a campaign.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    paid_orders = purchases(shop_orders)
    oms_orders = spark.read.schema(oms_schema(["prod_name", "qty"])).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    lines = product_lines(oms_orders)
    return best_sellers_by_tier(paid_orders, lines, limit)


# --- DuckDB reference queries used by the tests -----------------------------------------------------------------------

TIER_BEST_SELLERS = f"""
WITH {CUSTOMERS}, {CURRENT_ORDERS}, owners AS (
    SELECT order_no, arg_max(cust_key, seq) AS cust_key FROM purchases WHERE order_no <> '' GROUP BY order_no
)
SELECT amount_tier, row_number() OVER (PARTITION BY amount_tier ORDER BY sum(qty) DESC, product)::INT AS rank,
    product, sum(qty)::BIGINT AS total_qty
FROM lines JOIN owners USING (order_no) JOIN customers USING (cust_key)
GROUP BY amount_tier, product QUALIFY rank <= 10"""

CUSTOMER_TIER_MIGRATION = f"""
WITH {CUSTOMERS}, spend AS (
    SELECT sum(amount) FILTER (order_date <= DATE '2024-12-31') AS earlier, sum(amount) AS total
    FROM purchases GROUP BY cust_key
)
SELECT if(earlier IS NULL, 'new', {AMOUNT_TIER.format("earlier")}) AS from_tier,
    {AMOUNT_TIER.format("total")} AS to_tier,
    count(*) AS customers, sum(total - coalesce(earlier, 0))::BIGINT AS added_amount
FROM spend GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {CUSTOMERS}, members AS (
    SELECT cust_key, first_order, strftime(first_order, '%Y-%m') AS cohort,
        count(*) OVER (PARTITION BY date_trunc('month', first_order)) AS cohort_size
    FROM customers
)
SELECT cohort, date_diff('month', first_order, order_date)::INT AS months_after, cohort_size,
    count(DISTINCT cust_key) AS active_customers, count(*) AS order_count, sum(amount)::BIGINT AS revenue,
    count(DISTINCT cust_key) / cohort_size AS retention
FROM purchases JOIN members USING (cust_key) WHERE order_date IS NOT NULL GROUP BY 1, 2, 3"""

CUSTOMER_ACQUISITION_COST = f"""
WITH {CUSTOMERS}, {RUNS}, visits AS (
    SELECT cust_key, amount, order_date AS report_date, order_date = first_order AS is_new
    FROM purchases JOIN customers USING (cust_key)
), totals AS (
    SELECT report_date, spend,
        count(DISTINCT cust_key) FILTER (is_new) AS new_customers,
        count(DISTINCT cust_key) FILTER (NOT is_new) AS returning_customers,
        coalesce(sum(amount) FILTER (is_new), 0)::BIGINT AS new_revenue,
        coalesce(sum(amount) FILTER (NOT is_new), 0)::BIGINT AS returning_revenue
    FROM days LEFT JOIN visits USING (report_date) GROUP BY ALL
)
SELECT *, {amount_per_unit("spend", "new_customers")} AS cost_per_new_customer FROM totals"""
