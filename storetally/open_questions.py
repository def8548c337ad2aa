"""Send open chat questions, which metrics alone cannot answer, to a language model with point-in-time context.

Each question's context is persisted first for auditing, and its prompt is built from the stored row. Answers are
cached by prompt hash, so the same question about the same metrics costs one model call, even when it is repeated
across users or runs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from storetally.ads import campaign_figures, top_campaigns
from storetally.briefing import QUESTION_PROMPT, LanguageModel, ask_model
from storetally.chat import FREE_FORM, INTENT_RULES, IntentRules, routed_questions
from storetally.chat_replies import (
    is_latest_metrics_question,
    truncate_for_messenger,
    filter_by_intent,
)
from storetally.columns import (
    SHOP_TIME_ZONE,
    collect_in_order,
    null_to_empty_array,
    render,
    strip,
)
from storetally.daily import (
    RECENT_DAYS,
    SHOP_FIGURES,
    day_orders,
    period_coverage,
    stats_at_run_start,
)
from storetally.inputs import table_schema, with_current_run
from storetally.scaling import join_lookup
from storetally.storage import Warehouse, materialize

# --- Point-in-time question context -----------------------------------------------------------------------------------


def build_model_contexts(
    routed: DataFrame,
    runs_df: DataFrame,
    run_stats_df: DataFrame,
    run_campaigns_df: DataFrame,
    campaigns: int = 5,
) -> DataFrame:
    """Build the ``days`` and ``campaigns`` context for each open question, as of the time it was asked.

    Free-form questions get the latest day, and revenue questions get the days with revenue among the latest seven.
    Ad questions get all seven days plus the top campaigns from the latest day that had campaigns.
    """
    questions_df = filter_by_intent(routed, "shop", "ads", FREE_FORM).withColumn(
        "plain", is_latest_metrics_question()
    )
    # Every run start, including a rerun, changes the available data, so pick the current run by start time.
    with_run_df = with_current_run(
        questions_df,
        runs_df.withColumn("report_date", col("started_at")),
        "received_at",
    )
    snapshots_df = materialize(
        _build_run_snapshots(run_stats_df, run_campaigns_df, campaigns)
    )
    enriched_df = join_lookup(
        with_run_df, snapshots_df, ["run_id"], "message_id", "left"
    )

    intent = col("intent")
    recent_days = null_to_empty_array("recent")
    has_direct_answer = col("plain") & (
        (intent == "ads") | (get(recent_days, 0)["shop_revenue"] > 0)
    )
    needs_model = (intent == FREE_FORM) | ((size(recent_days) > 0) & ~has_direct_answer)
    days = F.slice(recent_days, 1, when(intent == FREE_FORM, 1).otherwise(RECENT_DAYS))
    dates = days["report_date"]
    campaign_snapshot = when(intent == "ads", col("leading"))
    return enriched_df.filter(needs_model).select(
        "message_id",
        "utterance",
        "intent",
        period_coverage(array_min(dates), array_max(dates), size(days)).alias(
            "period_label"
        ),
        F.filter(
            days, lambda day: (intent != "shop") | (day["shop_revenue"] > 0)
        ).alias("days"),
        campaign_snapshot["report_date"].alias("campaign_date"),
        null_to_empty_array(campaign_snapshot["campaigns"]).alias("campaigns"),
    )


def _build_run_snapshots(
    run_stats_df: DataFrame, run_campaigns_df: DataFrame, limit: int
) -> DataFrame:
    """Snapshot the latest days (``recent``) and top campaigns (``leading``) as of each run's start.

    ``turn`` is a run's sequence number in start order. A run is visible until ``replaced``, the first turn of a run
    with a higher id for the same report date. The windows cover only the run log, and each tracks a single value.
    """
    campaign = struct("campaign_name", "spend", "roas", "purchases")
    campaigns_by_run = top_campaigns(run_campaigns_df, limit, "run_id").groupBy(
        "run_id"
    )
    runs_df = run_stats_df.join(
        campaigns_by_run.agg(collect_in_order(campaign, "rank").alias("campaigns")),
        "run_id",
        "left",
    )
    higher_id_window = (
        Window.partitionBy("report_date")
        .orderBy(desc("run_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    runs_df = runs_df.withColumn(
        "turn", row_number().over(Window.orderBy("created_at", "run_id"))
    )
    runs_df = materialize(
        runs_df.withColumn("replaced", F.min("turn").over(higher_id_window))
    )

    as_of_turn = col("viewer")
    is_visible = (col("turn") <= as_of_turn) & (
        isnull("replaced") | (col("replaced") > as_of_turn)
    )
    daily_metrics = struct(
        "report_date", "spend", "ad_roas", "ad_purchases", "ad_cpa", *SHOP_FIGURES
    )
    visible_by_turn = (
        _get_latest_report_dates(runs_df)
        .join(runs_df, "report_date")
        .filter(is_visible)
        .groupBy(as_of_turn.alias("turn"))
    )
    recent_df = visible_by_turn.agg(
        sort_array(collect_list(daily_metrics), asc=False).alias("recent")
    )
    return (
        runs_df.select("turn", "run_id")
        .join(recent_df, "turn")
        .join(_get_latest_campaign_runs(runs_df), "turn", "left")
        .drop("turn")
    )


def _get_latest_report_dates(runs_df: DataFrame) -> DataFrame:
    """Return the latest report dates as of each ``turn`` (aliased to ``viewer``), one row per date.

    Computes a running top-N with one running maximum per rank. Each rank keeps the later of its current date and the
    candidate date, and passes the earlier one to the next rank.
    """
    preceding_window = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    is_new_date = col("turn") == F.min("turn").over(Window.partitionBy("report_date"))
    dates_df = runs_df.select(
        "turn", when(is_new_date, col("report_date")).alias("offered")
    )
    rank_cols = [f"place_{number}" for number in range(RECENT_DAYS)]
    for rank_col in rank_cols:
        next_candidate = when(
            isnotnull("held") & isnotnull("offered"), least("held", "offered")
        )
        dates_df = dates_df.withColumn("held", F.max("offered").over(preceding_window))
        dates_df = dates_df.withColumns(
            {rank_col: greatest("held", "offered"), "offered": next_candidate}
        )
    return dates_df.select(
        col("turn").alias("viewer"), explode(array(*rank_cols)).alias("report_date")
    )


def _get_latest_campaign_runs(runs_df: DataFrame) -> DataFrame:
    """Return the latest visible run with campaigns for each ``turn``. Only superseded runs are exploded per turn."""
    candidate = when(isnotnull("campaigns"), struct("report_date", "campaigns"))
    latest_unreplaced = F.max(when(isnull("replaced"), candidate)).over(
        Window.orderBy("turn")
    )
    visible_turns = explode(sequence("turn", col("replaced") - 1))
    superseded_df = runs_df.filter(col("replaced") > col("turn")).select(
        visible_turns, candidate
    )
    candidates_df = runs_df.select("turn", latest_unreplaced.alias("offer")).union(
        superseded_df
    )
    return candidates_df.groupBy("turn").agg(F.max("offer").alias("leading"))


def store_contexts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    rules: IntentRules = INTENT_RULES,
    tz: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Run :func:`build_model_contexts` on all logged questions and write each text and context to ``chat_contexts``."""
    campaigns_df = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    messages_df = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    allowed_users_df = spark.read.schema(table_schema("allowed_users")).parquet(
        f"{data_dir}/allowed_users.parquet"
    )
    daily_runs_df = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    shop_orders_df = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    questions_df = routed_questions(messages_df, allowed_users_df, rules)
    run_stats_df = stats_at_run_start(daily_runs_df, day_orders(shop_orders_df, tz))
    table = warehouse["chat_contexts"]
    table.replace(
        build_model_contexts(
            questions_df, daily_runs_df, run_stats_df, campaign_figures(campaigns_df)
        )
    )
    return table.read()


# --- Model inference --------------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class PromptRunResult:
    """The number of prompts sent to the model in a run, and the number that returned no answer."""

    asked: int
    failed: int


def build_context_prompts(contexts_df: DataFrame) -> DataFrame:
    """Build each question's ``prompt``, which embeds its full context as JSON, and its ``prompt_hash``."""
    context_json = to_json(struct("period_label", "days", "campaign_date", "campaigns"))
    prompts_df = contexts_df.select(
        "message_id",
        "intent",
        render(QUESTION_PROMPT, figures=context_json).alias("prompt"),
    )
    return prompts_df.withColumn("prompt_hash", sha2("prompt", 256))


def ask_open_questions(warehouse: Warehouse, model: LanguageModel) -> PromptRunResult:
    """Send unanswered prompts to the model and upsert into ``prompt_answers``. Failures are retried on the next run."""
    table = warehouse["prompt_answers"]
    prompts_df = (
        build_context_prompts(warehouse["chat_contexts"].read())
        .select("prompt_hash", "prompt")
        .distinct()
    )
    if table.exists():
        prompts_df = prompts_df.join(
            table.read().filter(isnotnull("answer")), table.keys, "left_anti"
        )
    answers_df = materialize(ask_model(prompts_df, model))
    table.upsert(answers_df)
    return PromptRunResult(
        *answers_df.agg(count("*"), count_if(isnull("answer"))).first()
    )


def load_open_answers(warehouse: Warehouse) -> DataFrame:
    """Return each stored question's messenger ``reply``, or the ``error`` if the model call failed."""
    questions_df = build_context_prompts(warehouse["chat_contexts"].read()).drop(
        "prompt"
    )
    answers_df = join_lookup(
        questions_df,
        warehouse["prompt_answers"].read(),
        ["prompt_hash"],
        "message_id",
        "left",
    )
    reply = when(isnotnull("answer"), truncate_for_messenger(strip("answer")))
    return answers_df.select("message_id", "intent", reply.alias("reply"), "error")


# --- Named queries ----------------------------------------------------------------------------------------------------


def chat_model_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language model's context of recent days and campaigns for each open question.

    Returns one row per revenue, ad or free-form question that metrics alone cannot answer, as of the time it was asked.
    """
    return store_contexts(spark, data_dir, Warehouse.temporary(spark)).drop("utterance")


def chat_model_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated prompts for the open questions from their stored contexts.

    Returns one row per model call, with the number of ``questions`` it answers and their lowest message id.
    """
    prompts_df = build_context_prompts(
        store_contexts(spark, data_dir, Warehouse.temporary(spark))
    )
    by_prompt = prompts_df.groupBy("prompt_hash", "intent", "prompt")
    return by_prompt.agg(
        count("*").alias("questions"), F.min("message_id").alias("first_message_id")
    )
