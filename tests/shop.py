"""Base test datasets derived from a directory of input tables."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storetally.ads import campaign_metrics
from storetally.analyses import briefing_analyses, competitor_analyses
from storetally.chat import INTENT_RULES, IntentRules, routed_questions
from storetally.columns import SHOP_TIME_ZONE
from storetally.competitors import competitor_lists
from storetally.customers import customer_summary, purchases
from storetally.daily import daily_stats, day_orders
from storetally.inputs import table_schema


@dataclass(frozen=True)
class ShopDataset:
    """The input tables in ``data_dir`` and the DataFrames derived from them."""

    spark: SparkSession
    data_dir: str
    tz: str = SHOP_TIME_ZONE
    intent_rules: IntentRules = field(default_factory=lambda: INTENT_RULES)

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return self.spark.read.schema(table_schema(name)).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Paid storefront orders that belong to a customer."""
        return purchases(self.table("shop_orders"), self.tz)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer with lifetime metrics and tiers."""
        return customer_summary(self.purchases)

    @cached_property
    def day_orders(self) -> DataFrame:
        """Storefront orders that count toward daily revenue."""
        return day_orders(self.table("shop_orders"), self.tz)

    @cached_property
    def daily_stats(self) -> DataFrame:
        """Ad and shop metrics per report date."""
        return daily_stats(self.table("daily_runs"), self.day_orders)

    @cached_property
    def campaigns(self) -> DataFrame:
        """Campaign metrics per report date."""
        return campaign_metrics(
            self.table("ad_campaign_rows"), self.table("daily_runs")
        )

    @cached_property
    def competitor_lists(self) -> DataFrame:
        """Each competitor's best sellers and new products per report date."""
        return competitor_lists(
            self.table("competitor_listings"), self.table("daily_runs")
        )

    @cached_property
    def briefings(self) -> DataFrame:
        """Model-generated analysis per report date."""
        return briefing_analyses(self.table("model_replies"))

    @cached_property
    def competitor_analyses(self) -> DataFrame:
        """Model-generated analysis per report date and competitor."""
        return competitor_analyses(self.table("model_replies"))

    @cached_property
    def questions(self) -> DataFrame:
        """Deduplicated chat requests with their route and intent."""
        return routed_questions(
            self.table("chat_messages"), self.table("allowed_users"), self.intent_rules
        )
