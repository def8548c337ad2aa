"""LLM-generated daily commentary, and the morning pipeline that processes one day from raw input to report."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from time import sleep

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from storetally.ads import CAMPAIGN_COLUMNS, spend_sort_order
from storetally.analyses import (
    BRIEFING,
    COMPETITOR,
    merge_briefing_replies,
    upsert_briefing_analyses,
    upsert_competitor_analyses,
)
from storetally.columns import (
    SHOP_TIME_ZONE,
    collect_in_order,
    null_to_empty_array,
    render,
)
from storetally.daily import DailySources, run_daily
from storetally.inputs import LINE_FIELDS, has_table, oms_schema
from storetally.reports import (
    DailyTables,
    build_campaign_struct,
    compare_with_shop,
    build_daily_context,
    render_metrics_template,
    export_digests,
    write_reports,
)
from storetally.sales import refresh_sales
from storetally.scaling import add_row_numbers
from storetally.storage import KeyedTable, Warehouse, checkpoint, materialize, run_steps

log = logging.getLogger(__name__)

# --- LLM prompts and inference. The caller supplies the model; none is bundled ----------------------------------------

CAMPAIGNS_PER_PART = 30
# Key columns that identify the subject of a commentary.
SUBJECT = ["report_date", "kind", "brand"]
CAMPAIGN_TOTALS = ("spend", "purchases", "purchase_value")

BRIEFING_PROMPT = """\
You advise an online fashion shop on performance marketing. The record below holds one day's ad \
figures, totals over all campaigns, the week so far and the shop's real orders. Money is in won. The campaigns come \
in parts by falling spend, and this is part {part} of {parts}: assess the whole day, and advise on these campaigns.
Answer in Korean with one JSON object and nothing else. Its fields: overall_assessment (three or four \
sentences that cite figures), weekly_trends (three objects with rank, title, description), \
action_items (three objects with priority, action, reason), optimization_suggestions (three texts).

{record}"""

COMPETITOR_PROMPT = """\
You advise an online fashion shop on its competitors. Compare the shop with the brand below.
Answer in Korean with one JSON object and nothing else. Its fields: highlight (at most 20 characters), \
strength, gap, immediate_action, benchmark_products (objects with name, reason).

Brand: {brand}, on {report_date}
Best sellers:
{best_sellers}
New products: {new_products}
The shop: {spend} won of ads at ROAS {ad_roas}; {shop_order_count} orders for {shop_revenue} won"""

QUESTION_PROMPT = """\
Answer a shop employee's question in Korean, in at most 60 words. Use only these figures, and name no \
period that they do not cover.

{figures}

Question: {utterance}"""


@dataclass(frozen=True)
class LanguageModel:
    """A prompt-to-reply callable with its concurrency and retry settings.

    ``ask`` runs on the executors, so it must be picklable. At most ``tasks * calls_per_task`` calls run concurrently.
    """

    ask: Callable[[str], str]
    tasks: int = 8
    calls_per_task: int = 4
    attempts: int = 3
    first_pause_seconds: float = 2.0


def compose_prompts(
    stats: DataFrame,
    campaigns: DataFrame,
    competitor_lists: DataFrame,
    campaigns_per_part: int = CAMPAIGNS_PER_PART,
) -> DataFrame:
    """Build briefing prompts for days with ad spend, campaigns or orders, plus one prompt per day and competitor.

    Briefings are split into numbered parts to fit the model's context window. Each campaign is in exactly one ``part``.
    """
    campaigns = checkpoint(campaigns.select(*CAMPAIGN_COLUMNS, "purchase_value"))
    # Sum as decimals so the totals are deterministic and unchanged data always produces the same prompt.
    sum_exprs = (
        F.sum(col(name).try_cast("decimal(28, 2)")).cast("double").alias(name)
        for name in CAMPAIGN_TOTALS
    )
    totals = campaigns.groupBy("report_date").agg(
        struct(count("*").alias("count"), *sum_exprs).alias("all_campaigns")
    )
    daily_context = build_daily_context(stats).join(totals, "report_date", "left")
    active_days = daily_context.filter(
        (col("spend") != 0) | isnotnull("shop_order_count") | isnotnull("all_campaigns")
    )
    part_count = coalesce(
        ceil(col("all_campaigns.count") / campaigns_per_part), lit(1)
    ).cast("int")
    day_parts = active_days.withColumn("parts", part_count).withColumn(
        "part", explode(sequence(lit(1), "parts"))
    )

    ranked = add_row_numbers(campaigns, spend_sort_order(), within=["report_date"])
    part = ceil(col("rank") / campaigns_per_part).cast("int").alias("part")
    campaigns_by_part = ranked.groupBy("report_date", part).agg(
        collect_in_order(build_campaign_struct(), "rank").alias("campaigns")
    )
    record = to_json(
        struct(
            *daily_context.columns, null_to_empty_array("campaigns").alias("campaigns")
        )
    )
    briefing_prompts = day_parts.join(
        campaigns_by_part, ["report_date", "part"], "left"
    ).select(
        "report_date",
        lit(BRIEFING),
        lit(""),
        "part",
        render(BRIEFING_PROMPT, record=record),
    )
    competitor_prompts = compare_with_shop(competitor_lists, stats).select(
        "report_date",
        lit(COMPETITOR),
        "brand",
        lit(1),
        render_metrics_template(COMPETITOR_PROMPT),
    )
    return briefing_prompts.union(competitor_prompts).toDF(*SUBJECT, "part", "prompt")


def combine_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one ``reply`` and ``prompt_hash`` per subject, skipping subjects with unanswered parts."""
    subjects = parts.groupBy(*SUBJECT).agg(
        count_if(isnull("reply")).alias("unanswered"),
        sha2(array_join(collect_in_order("prompt_hash", "part"), ""), 256).alias(
            "prompt_hash"
        ),
        collect_in_order("reply", "part").alias("replies"),
    )
    reply = when(col("kind") == BRIEFING, merge_briefing_replies("replies")).otherwise(
        get("replies", 0)
    )
    return subjects.filter(col("unanswered") == 0).select(
        *SUBJECT, reply.alias("reply"), "prompt_hash"
    )


def ask_model(prompts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's ``prompt`` with the model's ``answer``, or with the ``error`` from its last attempt.

    Every action on the result calls the model again, so materialize it before reuse.
    """
    ask = model.ask
    max_attempts = model.attempts
    initial_backoff = model.first_pause_seconds
    max_workers = model.calls_per_task

    def ask_with_retries(prompt: str) -> tuple[str | None, str | None]:
        last_error = None
        for attempt in range(max_attempts):
            if attempt:
                sleep(initial_backoff * 2 ** (attempt - 1))
            try:
                return ask(prompt), None
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, last_error

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers) as pool:
            for batch in batches:
                results = list(pool.map(ask_with_retries, batch["prompt"].to_pylist()))
                answers, errors = (
                    pa.array([result[i] for result in results], pa.string())
                    for i in (0, 1)
                )
                yield batch.drop_columns("prompt").append_column(
                    "answer", answers
                ).append_column("error", errors)

    schema = (
        StructType(list(prompts.drop("prompt").schema))
        .add("answer", "string")
        .add("error", "string")
    )
    return prompts.repartition(model.tasks, "prompt").mapInArrow(
        process_batches, schema
    )


# --- Reply storage ----------------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class CommentaryResult:
    """Counts of answered and failed prompts in a run. Failed prompts are retried on the next run."""

    answered: int
    failed: int


def daily_prompts(tables: DailyTables) -> DataFrame:
    """Build the briefing and competitor prompts for each day."""
    return compose_prompts(
        materialize(tables.stats), tables.campaigns, tables.competitor_lists
    )


def write_commentary(
    prompts: DataFrame, model: LanguageModel, warehouse: Warehouse
) -> CommentaryResult:
    """Send new or changed prompts to the model and store its commentary.

    Each reply is upserted into ``model_reply_parts`` with its prompt hash. Once all parts of a briefing are answered,
    the merged reply is upserted into ``model_replies`` and then the analysis tables. Prompts that fail every attempt
    are recorded in ``model_errors`` and retried on the next run.
    """
    parts_table = warehouse["model_reply_parts"]
    replies_table = warehouse["model_replies"]
    prompts = materialize(prompts.withColumn("prompt_hash", sha2("prompt", 256)))
    responses = materialize(ask_model(_filter_unstored(prompts, parts_table), model))
    is_answered = col("answer").isNotNull()
    parts_table.upsert(
        responses.filter(is_answered).select(
            *parts_table.keys, "prompt_hash", col("answer").alias("reply")
        )
    )
    warehouse["model_errors"].replace(responses.filter(~is_answered).drop("answer"))

    current_parts = prompts.drop("prompt").join(
        parts_table.read(), [*parts_table.keys, "prompt_hash"], "left"
    )
    new_replies = add_row_numbers(
        materialize(_filter_unstored(combine_parts(current_parts), replies_table)),
        replies_table.keys,
        "number",
    )
    reply_id = col("number") + _last_reply_id(warehouse)
    replies_table.upsert(
        new_replies.select(
            reply_id.alias("reply_id"), *replies_table.keys, "reply", "prompt_hash"
        )
    )
    upsert_briefing_analyses(replies_table.read(), warehouse)
    upsert_competitor_analyses(replies_table.read(), warehouse)

    result = CommentaryResult(
        *responses.agg(count_if(is_answered), count_if(~is_answered)).first()
    )
    log.info("%s", result)
    return result


def _filter_unstored(rows: DataFrame, table: KeyedTable) -> DataFrame:
    return (
        rows.join(table.read(), [*table.keys, "prompt_hash"], "left_anti")
        if table.exists()
        else rows
    )


def _last_reply_id(warehouse: Warehouse) -> int:
    """Return the highest stored ``reply_id``, or 0 if there is none.

    The analysis tables may contain replies loaded from input data, and new IDs must be higher than those too.
    """
    tables = (
        warehouse[name]
        for name in ("model_replies", "briefing_analysis", "competitor_analysis")
    )
    return max(
        (
            table.read().agg(F.max("reply_id")).first()[0] or 0
            for table in tables
            if table.exists()
        ),
        default=0,
    )


# --- Morning pipeline: process one report date from raw input to report and digest ------------------------------------


class NoRun(LookupError):
    """Raised when the run log has no entry for the requested report date."""


@dataclass(frozen=True)
class MorningResult:
    """Result of a morning run: the tables written, commentary counts, and the report and digest directories."""

    tables: list[str]
    commentary: CommentaryResult | None
    report: str
    digest: str


def run_morning(
    data_dir: str,
    warehouse: Warehouse,
    output: str,
    day: date,
    model: LanguageModel | None = None,
    tz: str = SHOP_TIME_ZONE,
) -> MorningResult:
    """Write a day's metrics and sales lines, generate commentary, and export the report and digest.

    Tables are written first and the text outputs are derived from them, so a model or report failure never loses
    the day's metrics. Steps with missing input are skipped. Rerunning a day overwrites its previous output.
    """
    spark = warehouse.spark
    sources = DailySources.read(warehouse.spark, data_dir)
    if sources.daily_runs.filter(col("report_date") == day).isEmpty():
        raise NoRun(f"daily_runs has no run for {day}")

    steps = {
        "daily tables": lambda: run_daily(sources, warehouse, day, tz),
        "sales lines": lambda: _refresh_day(data_dir, warehouse, day),
    }
    written_tables = [
        table for tables in run_steps(spark, steps).values() for table in tables
    ]

    commentary = None
    if model:
        prompts = daily_prompts(DailyTables.stored(warehouse, day))
        commentary = write_commentary(prompts, model, warehouse)

    tables = DailyTables.stored(warehouse, day)
    output_names = f"report_{day}", f"digest_{day}.json"
    write_reports(tables, output, output_names[0])
    export_digests(tables, output, output_names[1])
    return MorningResult(
        written_tables, commentary, *(f"{output}/{name}" for name in output_names)
    )


def _refresh_day(data_dir: str, warehouse: Warehouse, day: date) -> list[str]:
    if not has_table(warehouse.spark, data_dir, "oms_orders"):
        log.warning("oms_orders is missing; going on without it")
        return []
    extracts = warehouse.spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    refresh_sales(
        extracts.filter(col("order_date").startswith(day.isoformat())), warehouse
    )
    return ["product_sales"]


# --- Named queries ----------------------------------------------------------------------------------------------------


def commentary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM prompts for each day's briefing and competitor commentary.

    One row per part of a day's briefing, and one per day and brand. Every campaign is in exactly one part.
    """
    return daily_prompts(DailyTables.computed(spark, data_dir))
