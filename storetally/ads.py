"""Account-level and campaign-level advertising metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    when,
)

from storetally.columns import (
    decimal_or_zero,
    fixed_decimals,
    grouped,
    null_to_blank,
    null_to_zero,
    render,
    report_week_start,
    round_exact,
    truncate,
    ungrouped,
    rounded_ratio,
)
from storetally.inputs import (
    claim_days,
    filter_to_latest_runs,
    latest_runs,
    filter_report_day,
    split_reruns,
    table_schema,
)
from storetally.scaling import add_row_numbers, top_n_per_group
from storetally.shared_sql import (
    CAMPAIGNS,
    RUNS,
    WEEKS,
    band,
    format_thousands,
    amount_per_unit,
    round_two_decimals,
)
from storetally.storage import Warehouse, checkpoint

# --- Advertising metrics. The ad platform sends all numbers as strings ------------------------------------------------

# Maps each funnel step to a substring of its action types. An action counts toward the first matching step only.
FUNNEL_STEPS = {
    "purchases": "purchase",
    "add_to_cart": "add_to_cart",
    "checkouts": "initiate_checkout",
}

# Return on ad spend (ROAS) bands (good, caution, at risk) and the lower bounds of the first two.
GOOD = "양호"
CAUTION = "주의"
AT_RISK = "위험"
GOOD_FROM, CAUTION_FROM = 3.0, 1.5


def _sum_matching_actions(
    entries: Column, word: str, excluded_words: tuple[str, ...] = ()
) -> Column:
    def add_if_matching(total: Column, entry: Column) -> Column:
        action_type = entry["action_type"]
        is_match = action_type.contains(word)
        for excluded_word in excluded_words:
            is_match &= ~action_type.contains(excluded_word)
        return when(is_match, total + decimal_or_zero(entry["value"])).otherwise(total)

    return null_to_zero(aggregate(entries, lit(0.0), add_if_matching))


def funnel_count_columns(actions: Column) -> dict[str, Column]:
    """Return a count column per funnel step. Overlapping action types, such as ``omni_purchase``, are all summed."""
    words = tuple(FUNNEL_STEPS.values())
    return {
        step: _sum_matching_actions(actions, words[i], words[:i])
        for i, step in enumerate(FUNNEL_STEPS)
    }


def purchase_value(action_values: Column) -> Column:
    """Sum the purchase revenue attributed by the ad platform."""
    return _sum_matching_actions(action_values, FUNNEL_STEPS["purchases"])


def insight_metric_columns(record: Column) -> list[Column]:
    """Parse an account or campaign record into typed metric columns. Missing or malformed values default to 0."""
    metrics = {
        "spend": decimal_or_zero(record["spend"]),
        "impressions": truncate(decimal_or_zero(record["impressions"])),
        "clicks": truncate(decimal_or_zero(record["clicks"])),
        "ctr": decimal_or_zero(record["ctr"]),
        **funnel_count_columns(record["actions"]),
        "purchase_value": purchase_value(record["action_values"]),
    }
    return [metric.alias(name) for name, metric in metrics.items()]


def ad_roas(value: Column, spend: Column) -> Column:
    """Attributed revenue per won spent, to two decimals; 0 without spend."""
    return when(spend != 0, round_exact(value / spend, 2)).otherwise(0.0)


def shop_roas(revenue: Column, spend: Column) -> Column:
    """Return actual shop revenue per won spent, rounded to two decimals, or 0 if spend is not positive."""
    return when(spend > 0, round_exact(revenue / spend, 2)).otherwise(0.0)


def ad_cpa(spend: Column, purchases: Column) -> Column:
    """Return cost per purchase (CPA) in whole won, or 0 if there are no purchases."""
    return rounded_ratio(spend, purchases)


def roas_band(
    roas: Column,
    good_threshold: float = GOOD_FROM,
    caution_threshold: float = CAUTION_FROM,
) -> Column:
    """Classify a rounded ROAS as good, caution or at risk."""
    return (
        when(roas >= good_threshold, GOOD)
        .when(roas >= caution_threshold, CAUTION)
        .otherwise(AT_RISK)
    )


# --- Accounts and campaigns -------------------------------------------------------------------------------------------

CAMPAIGN_COLUMNS = [
    "seq",
    "report_date",
    "campaign_name",
    "spend",
    "roas",
    "purchases",
    "cpa",
    "clicks",
    "impressions",
    "ctr",
]
NO_VALUE = "—"


def with_roas_and_cpa(figures: DataFrame) -> DataFrame:
    """Add ``roas`` and ``cpa`` columns derived from spend, purchases and purchase value."""
    spend = col("spend")
    return figures.withColumns(
        {
            "roas": ad_roas(col("purchase_value"), spend),
            "cpa": ad_cpa(spend, col("purchases")),
        }
    )


def account_metrics(runs: DataFrame) -> DataFrame:
    """Return account-level metrics per run. If the fetch failed, metrics are 0 and ``has_ads`` is false."""
    has_ads = (array_size("ad_account") > 0).eqNullSafe(True).alias("has_ads")
    return with_roas_and_cpa(
        runs.select(
            "run_id",
            "report_date",
            "started_at",
            has_ads,
            *insight_metric_columns(get("ad_account", 0)),
        )
    )


def campaign_figures(campaign_rows: DataFrame, day_key: str = "run_id") -> DataFrame:
    """Return typed metrics, ROAS and CPA for each campaign row with positive spend."""
    name = null_to_blank("campaign_name").alias("campaign_name")
    metrics = campaign_rows.select(
        "seq", day_key, name, *insight_metric_columns(struct(*campaign_rows.columns))
    )
    return with_roas_and_cpa(metrics.filter(col("spend") > 0))


def campaign_metrics(campaign_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return :func:`campaign_figures` for the latest run of each report day."""
    return campaign_figures(
        filter_to_latest_runs(campaign_rows, runs, "seq"), "report_date"
    )


def spend_sort_order() -> list[Column]:
    """Return the sort order for all campaign tables: spend descending, with ties broken by arrival order."""
    return [desc("spend"), asc("seq")]


def top_campaigns(
    campaigns: DataFrame, limit: int = 5, day_key: str = "report_date"
) -> DataFrame:
    """Return each day's top campaigns by spend, with their rank and ROAS band."""
    candidates = campaigns.select(
        day_key, "seq", "campaign_name", "spend", "purchases", "roas"
    )
    top_ranked = top_n_per_group(candidates, [day_key], spend_sort_order(), limit)
    return top_ranked.drop("seq").withColumn("roas_band", roas_band(col("roas")))


def format_metrics(campaigns: DataFrame) -> DataFrame:
    """Add formatted report columns for spend, purchases, cost per purchase and click-through rate."""
    has_purchases = col("purchases") > 0
    return campaigns.withColumns(
        {
            "spend_text": render("₩{n}", n=grouped("spend")),
            "purchases_text": when(
                has_purchases, render("{n}건", n=ungrouped("purchases"))
            ).otherwise(NO_VALUE),
            "cpa_text": when(has_purchases, render("₩{n}", n=grouped("cpa"))).otherwise(
                NO_VALUE
            ),
            "ctr_text": render("{n}%", n=fixed_decimals("ctr", 2)),
        }
    )


def get_campaigns_for_day(campaigns: DataFrame, day: date | None = None) -> DataFrame:
    """Return the ranked, formatted campaign table for ``day``, defaulting to the latest day with campaigns."""
    day_campaigns = checkpoint(
        filter_report_day(campaigns.select(*CAMPAIGN_COLUMNS), day)
    )
    return format_metrics(add_row_numbers(day_campaigns, spend_sort_order()))


def funnel_by_campaign(campaigns: DataFrame) -> DataFrame:
    """Aggregate each campaign's lifetime funnel from impressions to purchases, adding ROAS, CPA and ROAS band."""
    sum_columns = (
        "spend",
        "impressions",
        "clicks",
        "add_to_cart",
        "checkouts",
        "purchases",
        "purchase_value",
    )
    totals = campaigns.groupBy("campaign_name").agg(
        count_distinct("report_date").alias("days"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )
    return with_roas_and_cpa(totals).withColumn("roas_band", roas_band(col("roas")))


def week_to_date_metrics(daily_metrics: DataFrame) -> DataFrame:
    """For each report day, return one row per day in its week to date that has ad metrics."""
    week_start = report_week_start(col("report_date"))
    date_spine = daily_metrics.select(
        "report_date",
        explode(sequence(week_start, "report_date")).alias("ad_date"),
        week_start.alias("week_start"),
    )
    days_with_ads = daily_metrics.filter(col("has_ads"))
    metrics = days_with_ads.select(
        col("report_date").alias("ad_date"), "spend", "purchases", "roas"
    )
    return date_spine.join(metrics, "ad_date").select(
        *date_spine.columns, "spend", "purchases", "roas"
    )


# --- Campaign response model: attributed revenue regressed on daily spend ---------------------------------------------

MIN_DAYS = 7


def fit_campaign_response(campaigns: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Fit a least-squares line per campaign. The slope, ``marginal_roas``, is the revenue per additional won spent.

    All regressions run in a single aggregation. Campaigns with fewer than ``min_days`` days or constant spend are
    excluded.
    """
    daily_totals = campaigns.groupBy("campaign_name", "report_date").agg(
        F.sum("spend").alias("x"), F.sum("purchase_value").alias("y")
    )
    revenue_varies = F.min("y") < F.max("y")
    fits = daily_totals.groupBy("campaign_name").agg(
        count("*").alias("days"),
        avg("x").alias("mean_spend"),
        avg("y").alias("mean_value"),
        when(revenue_varies, regr_slope("y", "x"))
        .otherwise(0.0)
        .alias("marginal_roas"),
        when(revenue_varies, regr_r2("y", "x")).alias("r_squared"),
        (F.min("x") < F.max("x")).alias("varies"),
    )
    return fits.filter((col("days") >= min_days) & col("varies")).drop("varies")


# --- Writing the campaigns table --------------------------------------------------------------------------------------


def store_campaigns(
    campaigns: DataFrame, days: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the given report days in the ``campaigns`` table."""
    warehouse["campaigns"].replace_days(
        campaigns.select(*CAMPAIGN_COLUMNS, "purchase_value"), days
    )


def replace_campaign_days(
    campaign_rows: DataFrame, runs: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite each run's day in ``campaigns``, unless a later run is already stored. An empty run clears its day."""
    days = claim_days(runs, "run_id", warehouse["campaign_runs"])
    store_campaigns(campaign_metrics(campaign_rows, runs), days, warehouse)


# --- Named queries ----------------------------------------------------------------------------------------------------


def campaign_day_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaigns from each day's first run, then overwrite the days that were rerun.

    Returns one row per campaign record with spend, read back from the table. An empty rerun clears its day.
    """
    campaign_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    warehouse = Warehouse.temporary(spark)
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    for runs in split_reruns(daily_runs):
        replace_campaign_days(campaign_rows, runs, warehouse)
    return warehouse["campaigns"].read().drop("purchase_value")


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each campaign's funnel from impressions to purchases, with ROAS and CPA.

    Returns one row per campaign name with lifetime totals and ROAS band, to show where visitors drop off.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    campaign_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    campaigns = campaign_metrics(campaign_rows, daily_runs)
    return funnel_by_campaign(campaigns)


def top_campaigns_per_day(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Rank each day's top campaigns by spend and assign their ROAS bands.

    Returns one row per report day and rank. Used in digests and chat replies.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    campaign_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    campaigns = campaign_metrics(campaign_rows, daily_runs)
    return top_campaigns(campaigns, limit)


def latest_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest day's campaign table, formatted for the report.

    Returns one row per campaign record for the latest day with campaigns, ranked by spend descending.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    campaign_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    campaigns = campaign_metrics(campaign_rows, daily_runs)
    return get_campaigns_for_day(campaigns).select(
        "rank",
        "report_date",
        "campaign_name",
        "spend",
        "roas",
        "spend_text",
        "purchases_text",
        "cpa_text",
        "ctr_text",
    )


def weekly_ad_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily ad metrics in each report day's week to date.

    Returns one row per report day and day since Monday. A Sunday includes only itself, since it is reported in the
    following week.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    daily_metrics = account_metrics(latest_runs(daily_runs))
    return week_to_date_metrics(daily_metrics)


def campaign_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's marginal ROAS: the revenue per additional won of daily spend.

    Returns one row per campaign with at least a week of varying spend. A high average ROAS can mask a low marginal one.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    campaign_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    campaigns = campaign_metrics(campaign_rows, daily_runs)
    return fit_campaign_response(campaigns)


# --- DuckDB reference queries that the tests compare against ----------------------------------------------------------

CAMPAIGN_DAY_REPLACE = f"""
WITH {RUNS}, {CAMPAIGNS}
SELECT seq, report_date, campaign_name, spend, roas, purchases, cpa, clicks, impressions, ctr FROM campaigns"""

CAMPAIGN_FUNNEL = f"""
WITH {RUNS}, {CAMPAIGNS}, totals AS (
    SELECT campaign_name, count(DISTINCT report_date) AS days, sum(spend) AS spend,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(add_to_cart) AS add_to_cart,
        sum(checkouts) AS checkouts, sum(purchases) AS purchases, sum(purchase_value) AS purchase_value
    FROM campaigns GROUP BY campaign_name
)
SELECT *, {round_two_decimals("purchase_value / spend")} AS roas, {amount_per_unit("spend", "purchases")} AS cpa,
    {band("roas")} AS roas_band
FROM totals"""

TOP_CAMPAIGNS_PER_DAY = f"""
WITH {RUNS}, {CAMPAIGNS}
SELECT report_date, row_number() OVER (PARTITION BY report_date ORDER BY spend DESC, seq)::INT AS rank,
    campaign_name, spend, purchases, roas, {band("roas")} AS roas_band
FROM campaigns QUALIFY rank <= 5"""

LATEST_CAMPAIGNS = f"""
WITH {RUNS}, {CAMPAIGNS}
SELECT row_number() OVER (ORDER BY spend DESC, seq) AS rank, report_date, campaign_name, spend, roas,
    '₩' || {format_thousands("spend")} AS spend_text, if(purchases > 0, printf('%.0f건', purchases), '—') AS purchases_text,
    if(purchases > 0, '₩' || {format_thousands("cpa")}, '—') AS cpa_text, printf('%.2f%%', ctr) AS ctr_text
FROM campaigns WHERE report_date = (SELECT max(report_date) FROM campaigns)"""

WEEKLY_AD_TREND = f"WITH {RUNS}, {WEEKS} SELECT * FROM weeks"

CAMPAIGN_RESPONSE_MODEL = f"""
WITH {RUNS}, {CAMPAIGNS}, points AS (
    SELECT campaign_name, sum(spend) AS x, sum(purchase_value) AS y FROM campaigns GROUP BY campaign_name, report_date
)
SELECT campaign_name, count(*) AS days, avg(x) AS mean_spend, avg(y) AS mean_value,
    if(count(DISTINCT y) > 1, covar_pop(x, y) / var_pop(x), 0) AS marginal_roas,
    if(count(DISTINCT y) > 1, corr(x, y) ** 2, NULL) AS r_squared
FROM points GROUP BY campaign_name HAVING count(*) >= 7 AND count(DISTINCT x) > 1"""
