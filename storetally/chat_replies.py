"""Answer routed chatbot questions from the current warehouse tables or from point-in-time input data."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    datediff,
    dense_rank,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    last,
    length,
    lit,
    lower,
    named_struct,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    timestamp_seconds,
    unix_date,
    when,
    year,
)

from storetally.ads import campaign_figures, roas_band, top_campaigns
from storetally.analyses import (
    briefing_analyses,
    get_briefing_for_day,
    competitor_analyses,
)
from storetally.briefing import QUESTION_PROMPT, LanguageModel, ask_model
from storetally.chat import (
    ANSWER,
    EMPTY,
    FREE_FORM,
    INTENT_RULES,
    UNKNOWN_USER,
    IntentRules,
    allowed_route,
    classify_messages,
    routed_questions,
    tag_message_periods,
)
from storetally.columns import (
    LAST_EPOCH_SECOND,
    SHOP_TIME_ZONE,
    collect_in_order,
    contains_any,
    grouped,
    is_stale,
    local_date,
    blank_to_null,
    null_to_empty_array,
    null_to_zero,
    render,
    strip,
    translate_code,
    truncate_text,
)
from storetally.competitors import (
    SNAPSHOT_KEY,
    best_sellers_text,
    competitor_lists_per_run,
    has_products,
)
from storetally.daily import (
    RECENT_DAYS,
    SHOP_FIGURES,
    day_orders,
    latest_stats,
    period_coverage,
    stats_at_run_start,
)
from storetally.inputs import empty_table, oms_schema, table_schema, with_current_run
from storetally.orders import top_backlog_families, backlog_lines
from storetally.products import ALL, PERIOD, period_best_sellers
from storetally.reports import (
    DailyTables,
    render_metrics_template,
    format_top_campaigns,
)
from storetally.scaling import (
    join_lookup,
    latest_per_key,
    materialize_if_large,
    add_row_numbers,
    collect_ordered_lists,
    top_n_per_group,
)
from storetally.shared_sql import ROUTED_MESSAGES, SEASON, STATS, band, shortened
from storetally.storage import Warehouse, materialize

# --- Metric and product answers for routed chat questions -------------------------------------------------------------
# Questions far outnumber the distinct answers, so answers are computed once per run or period and then looked up.

DIRECT = "direct"
NEEDS_MODEL = "needs_model"
NO_DATA = "no_data"
PRODUCTS_PER_ANSWER = 10
PRODUCT_NAME_LENGTH = 55

# Keywords that identify questions about the latest shop metrics, return on ad spend (ROAS) and campaigns.
LATEST_FIGURE_WORDS = ("어제", "오늘", "최근", "매출", "주문")
ROAS_WORDS = ("ROAS", "roas")
CAMPAIGN_WORD = "캠페인"


def filter_by_intent(routed: DataFrame, *intents: str) -> DataFrame:
    """Return questions from allowed users that match any of the given intents."""
    return routed.filter((col("route") == ANSWER) & col("intent").isin(*intents))


def is_latest_metrics_question() -> Column:
    """Check whether a shop or ad question can be answered directly from the latest daily metrics."""
    text, intent = col("utterance"), col("intent")
    return ((intent == "shop") & contains_any(text, LATEST_FIGURE_WORDS)) | (
        (intent == "ads")
        & contains_any(text, ROAS_WORDS)
        & ~text.contains(CAMPAIGN_WORD)
    )


def answer_metric_questions(
    routed: DataFrame, runs: DataFrame, run_stats: DataFrame, tz: str = SHOP_TIME_ZONE
) -> DataFrame:
    """Answer shop and ad questions from the run that was current when each was asked.

    ``run_stats`` comes from :func:`~.daily.stats_at_run_start`. The ``outcome`` is needs_model if the metrics
    alone cannot answer the question, and no_data if the question predates the first run.
    """
    questions = filter_by_intent(routed, "shop", "ads").select(
        "message_id",
        "received_at",
        "intent",
        is_latest_metrics_question().alias("plain"),
    )
    with_run = with_current_run(questions, runs, "received_at")
    with_stats = join_lookup(
        with_run, materialize_if_large(run_stats), ["run_id"], "message_id", "left"
    )

    is_direct_shop = (
        col("plain") & (col("intent") == "shop") & (col("shop_revenue") > 0)
    )
    is_direct_ads = col("plain") & (col("intent") == "ads") & col("run_id").isNotNull()
    outcome = (
        when(col("run_id").isNull(), NO_DATA)
        .when(is_direct_shop | is_direct_ads, DIRECT)
        .otherwise(NEEDS_MODEL)
    )
    age_days = datediff(local_date("received_at", tz), "report_date")
    return with_stats.select(
        "message_id",
        "intent",
        outcome.alias("outcome"),
        "report_date",
        age_days.alias("age_days"),
        when(age_days.isNotNull(), is_stale(age_days)).alias("stale"),
        *(
            when(is_direct_shop, col(name)).alias(name)
            for name in (*SHOP_FIGURES, "shop_roas")
        ),
        *(
            when(is_direct_ads, col(name)).alias(name)
            for name in ("spend", "ad_roas", "ad_purchases", "ad_cpa")
        ),
        when(is_direct_ads, roas_band(col("ad_roas"))).alias("roas_band"),
    )


def with_requested_period(questions: DataFrame) -> DataFrame:
    """Add the requested period's label and ``year``/``season`` join keys for :func:`~.products.period_best_sellers`."""
    tagged = tag_message_periods(questions)
    return tagged.withColumns(
        {name: coalesce(col(name).cast("string"), lit(ALL)) for name in PERIOD}
    )


def sales_year_span(sales: DataFrame) -> Column:
    """Return a scalar subquery yielding a struct with the ``first_year`` and ``last_year`` of all sales."""
    year_bounds = year(F.min("order_date")).alias("first_year"), year(
        F.max("order_date")
    ).alias("last_year")
    return sales.agg(struct(*year_bounds)).scalar()


def answer_product_questions(
    routed: DataFrame, sales: DataFrame, limit: int = PRODUCTS_PER_ANSWER
) -> DataFrame:
    """Return the best sellers for each product question's period, or one row with rank 0 if it has no sales."""
    questions = with_requested_period(filter_by_intent(routed, "products")).withColumn(
        "span", sales_year_span(sales)
    )
    # Safe to broadcast: the row count per calendar period is bounded.
    best_sellers = period_best_sellers(sales, limit).withColumn(
        "short_name", truncate_text(col("product"), PRODUCT_NAME_LENGTH)
    )
    return questions.join(broadcast(best_sellers), PERIOD, "left").select(
        "message_id",
        null_to_zero("rank").alias("rank"),
        "period_label",
        "short_name",
        "total_qty",
        "total_revenue",
        "span.*",
    )


# --- Competitor answers: mentioned brands, or an overview of all brands -----------------------------------------------
# Spark decides what to broadcast from on-disk size, and repeated strings and sequential IDs compress very well. Tables
# with one row per question or analysis therefore use a sort-merge join hint to prevent an oversized broadcast.

ANALYSIS_LABELS = {
    "highlight": "핵심",
    "strength": "강점",
    "gap": "우리의 기회",
    "immediate_action": "추천 조치",
}


def competitor_texts(
    questions: DataFrame,
    runs: DataFrame,
    snapshots: DataFrame,
    analyses: DataFrame,
    reply_length: int | None,
) -> DataFrame:
    """Return a ``text`` and ``report_date`` per ``message_id``, using competitor snapshots as of ``asked_at``.

    ``snapshots`` has one row per ``run_id`` and brand. A mentioned brand uses its own latest snapshot and is omitted if
    it had none yet; it never falls back to another brand. If ``reply_length`` is set, text is built only to that limit.
    """
    runs = runs.select("run_id", "report_date", "started_at")
    non_empty_snapshots = snapshots.filter(has_products()).select(
        "run_id", "brand", "best_sellers"
    )
    dated_snapshots = join_lookup(non_empty_snapshots, runs, ["run_id"], "brand")
    brands = materialize(
        _format_brand_texts(
            dated_snapshots.join(analyses.hint("merge"), SNAPSHOT_KEY, "left")
        )
    )
    mentions = materialize(
        _match_brand_mentions(questions, brands.select("brand").distinct())
    )

    unmatched = questions.select("message_id", "asked_at").join(
        mentions.hint("merge"), "message_id", "left_anti"
    )
    with_run = with_current_run(
        unmatched, runs.join(brands.select("run_id").distinct(), "run_id"), "asked_at"
    )
    overviews = join_lookup(
        with_run,
        materialize_if_large(_overviews(brands, reply_length)),
        ["run_id"],
        "message_id",
    )
    return _latest_lists(mentions, brands, reply_length).unionByName(
        overviews.select("message_id", "report_date", "text")
    )


def _truncate_for_reply(text: Column, reply_length: int | None) -> Column:
    """Truncate to ``reply_length``, if set, plus one character so the final truncation can detect overflow."""
    return (substring(text, 1, reply_length + 1) if reply_length else text).alias(
        "text"
    )


def _format_brand_texts(brands: DataFrame) -> DataFrame:
    detail_text = concat_ws(
        "\n",
        render(
            "{report_date} {brand} 인기 상품\n{listed}",
            listed=best_sellers_text("best_sellers"),
        ),
        *(
            render(label + ": {value}", value=blank_to_null(name))
            for name, label in ANALYSIS_LABELS.items()
        ),
    )
    summary_line = concat_ws(
        " · ",
        "brand",
        render("1위 {name}", name=get("best_sellers.name", 0)),
        blank_to_null("highlight"),
    )
    return brands.select(
        "run_id",
        "report_date",
        "started_at",
        "brand",
        detail_text.alias("text"),
        summary_line.alias("line"),
    )


def _match_brand_mentions(questions: DataFrame, brands: DataFrame) -> DataFrame:
    """Join each question's character n-grams to brand names, so its cost does not grow with the number of brands."""
    brand_names = materialize(
        brands.withColumn("name", lower(strip("brand"))).filter(col("name") != "")
    )
    name_lengths = brand_names.agg(collect_set(length("name"))).scalar()
    utterances = questions.select(
        "message_id",
        "asked_at",
        lower("utterance").alias("said"),
        name_lengths.alias("lengths"),
    )
    ngrams = array_distinct(
        regexp_extract_all("said", format_string("(?s)(?=(.{%d})).", "length"), 1)
    )
    with_length = utterances.withColumn("length", explode("lengths"))
    candidates = with_length.select(
        "message_id", "asked_at", explode(ngrams).alias("name")
    )
    return join_lookup(candidates, brand_names, ["name"], "message_id").select(
        "message_id", "asked_at", "brand"
    )


def _latest_lists(
    named: DataFrame, brands: DataFrame, reply_length: int | None
) -> DataFrame:
    """Concatenate each mentioned brand's latest snapshot text as of ``asked_at``, longest brand name first.

    A brand has one snapshot per run, so its collected history is bounded by the number of daily runs.
    """
    snapshots = sort_array(
        collect_list(struct("report_date", "run_id", "started_at")), asc=False
    )
    histories = materialize_if_large(
        brands.groupBy("brand").agg(snapshots.alias("fetches"))
    )
    latest = get(
        F.filter("fetches", lambda snapshot: snapshot["started_at"] <= col("asked_at")),
        0,
    )
    with_run = join_lookup(named, histories, ["brand"], "message_id").select(
        "message_id", "brand", latest["run_id"]
    )
    texts = join_lookup(
        with_run.toDF("message_id", "brand", "run_id"),
        brands,
        ["run_id", "brand"],
        "message_id",
    )
    ordered_texts = collect_in_order("text", struct(-length("brand"), "brand"))
    return texts.groupBy("message_id").agg(
        F.min("report_date").alias("report_date"),
        _truncate_for_reply(array_join(ordered_texts, "\n\n"), reply_length),
    )


def _overviews(brands: DataFrame, reply_length: int | None) -> DataFrame:
    """Build a competitor overview for each run, with one line per brand.

    Each line takes at least two characters, so lines beyond ``reply_length // 2`` cannot fit and are dropped.
    """
    brand_counts = brands.groupBy("run_id", "report_date").agg(
        count("*").alias("brands")
    )
    brand_lines = brands.select("run_id", "brand", "line")
    if reply_length:
        top_lines_by_run = top_n_per_group(
            brand_lines, ["run_id"], ["brand"], reply_length // 2
        ).groupBy("run_id")
        lines = top_lines_by_run.agg(collect_in_order("line", "rank").alias("lines"))
    else:
        lines = collect_ordered_lists(
            add_row_numbers(brand_lines, ["brand", "run_id"]),
            "run_id",
            col("line"),
            "rank",
            "lines",
        )
    text = render(
        "{report_date} 경쟁사 {brands}곳\n{lines}", lines=array_join("lines", "\n")
    )
    return brand_counts.join(lines, "run_id").select(
        "run_id", "report_date", _truncate_for_reply(text, reply_length)
    )


# --- Reply text rendering ---------------------------------------------------------------------------------------------
# Each possible reply is rendered once and keyed by a topic such as briefing:5001 or products:2024:spring, so questions
# need only a single lookup join. Topic rows also include the metrics quoted in the text, for consumers that apply their
# own formatting.

# The messenger's length limit, and the number of characters kept before "..." when truncating.
REPLY_LENGTH, REPLY_KEPT = 950, 947
CAMPAIGNS_PER_REPLY = 5

FIXED_REPLIES = {
    EMPTY: "궁금한 내용을 적어 주세요. 예: 어제 매출, 광고 ROAS",
    "stock": "재고 수량은 이 봇에 없습니다. 재고 관리 화면에서 확인해 주세요.",
    "delivery": "배송을 기다리는 주문이 없습니다.",
}
NO_DATA_REPLY = "이 질문에 답할 데이터가 아직 없습니다."
STALE_NOTE = "※ {age}일 전({report_date}) 자료입니다."


def _concat_ordered_lines(line: Column, order_by: str) -> Column:
    return blank_to_null(array_join(collect_in_order(line, order_by), "\n"))


def _collect_ranking(name: Column | str, units: str) -> Column:
    return collect_in_order(
        named_struct(lit("name"), name, lit("qty"), units), "rank"
    ).alias("ranking")


def _recent_days(run_stats: DataFrame) -> DataFrame:
    """Summarize the recent days up to each run's report date, using the stats stored when that run started."""
    days = run_stats.withColumn(
        "day_no", dense_rank().over(Window.orderBy("report_date"))
    )
    lookback_day = explode(sequence(col("day_no") - RECENT_DAYS + 1, "day_no")).alias(
        "day_no"
    )
    run_lookbacks = days.select(
        col("run_id").alias("viewer"),
        col("created_at").alias("viewed_at"),
        lookback_day,
    )
    stats_as_of_run = run_lookbacks.join(days, "day_no").filter(
        col("created_at") <= col("viewed_at")
    )
    shop_line = render_metrics_template(
        "{report_date} 주문 {shop_order_count}건 · 매출 {shop_revenue}원 · 객단가 {shop_aov}원"
    )
    ad_line = render_metrics_template(
        "{report_date} 광고비 {spend}원 · ROAS {ad_roas}x · 구매 {ad_purchases}건 · CPA {ad_cpa}원"
    )
    return (
        latest_per_key(stats_as_of_run, ["viewer", "report_date"], "run_id")
        .groupBy(col("viewer").alias("run_id"))
        .agg(
            period_coverage(
                F.min("report_date"), F.max("report_date"), count("*")
            ).alias("period"),
            _concat_ordered_lines(
                when(col("has_shop"), shop_line), "report_date"
            ).alias("shop_days"),
            _concat_ordered_lines(ad_line, "report_date").alias("ad_days"),
        )
    )


def run_topics(
    run_stats: DataFrame, run_campaigns: DataFrame, briefings: DataFrame
) -> DataFrame:
    """Build the shop, ads, briefing and free-form replies for each daily run.

    Missing commentary is forward-filled from the latest earlier day. The unpartitioned windows
    cover only the run log, which grows with the number of days rather than with shop volume.
    """
    filled_assessment = last("overall_assessment", ignorenulls=True).over(
        Window.orderBy("report_date")
    )
    run_summaries = (
        run_stats.join(_recent_days(run_stats), "run_id")
        .join(
            format_top_campaigns(run_campaigns, CAMPAIGNS_PER_REPLY, "run_id"),
            "run_id",
            "left",
        )
        .join(
            briefings.select("report_date", "overall_assessment"), "report_date", "full"
        )
        .withColumn("overall_assessment", filled_assessment)
        .filter(isnotnull("run_id"))
    )
    shop_text = render_metrics_template(
        "주문 {shop_order_count}건 · 매출 {shop_revenue}원\n객단가 {shop_aov}원 · 실제 ROAS {shop_roas}x"
    )
    ad_text = render_metrics_template(
        "광고비 {spend}원 · ROAS {ad_roas}x ({band})\n구매 {ad_purchases}건 · CPA {ad_cpa}원",
        band=roas_band(col("ad_roas")),
    )
    run_summaries = run_summaries.withColumns(
        {"shop": when(col("has_shop"), shop_text), "ads": ad_text}
    )

    shop_trend = render("주문 추이 {period}\n{shop_days}")
    ad_trend = concat_ws(
        "\n\n",
        render("광고 추이 {period}\n{ad_days}"),
        render("지출 상위 캠페인\n{top_campaigns}"),
    )
    assessment = render("총평: {text}", text=blank_to_null("overall_assessment"))
    true_lit, false_lit = lit(True), lit(False)
    replies = {
        "shop_latest": (
            coalesce(render("{report_date} 주문\n{shop}"), shop_trend),
            ~col("has_shop"),
        ),
        "shop": (shop_trend, true_lit),
        "ads_latest": (render("{report_date} 광고\n{ads}"), false_lit),
        "ads": (ad_trend, true_lit),
        "briefing": (
            concat_ws(
                "\n\n", render("{report_date} 브리핑"), "shop", "ads", assessment
            ),
            false_lit,
        ),
        FREE_FORM: (
            concat_ws("\n", render("{report_date} 기준 수치"), "shop", "ads"),
            true_lit,
        ),
    }
    topic_structs = (
        struct(
            render(name + ":{run_id}").alias("topic"),
            text.alias("text"),
            needs_model.alias("needs_model"),
        )
        for name, (text, needs_model) in replies.items()
    )
    return run_summaries.select(
        inline(array(*topic_structs)),
        "report_date",
        "shop_revenue",
        "ad_roas",
        "overall_assessment",
    )


def competitor_topics(texts: DataFrame) -> DataFrame:
    """Convert the output of :func:`competitor_texts` to one topic per question."""
    topic = render("competitor:{message_id}")
    return texts.select(
        topic.alias("topic"), "text", lit(True).alias("needs_model"), "report_date"
    )


def product_topics(sales: DataFrame) -> DataFrame:
    """Build the best-seller reply for each year and season."""
    short_name = truncate_text(col("product"), PRODUCT_NAME_LENGTH)
    line = render(
        "{rank}. {name} ({units}개, {revenue}원)",
        name=short_name,
        units=grouped("total_qty"),
        revenue=grouped("total_revenue"),
    )
    year_span = sales_year_span(sales)
    by_period = period_best_sellers(sales, PRODUCTS_PER_ANSWER).groupBy(
        "year", "season"
    )
    rankings = by_period.agg(
        _collect_ranking(short_name, "total_qty"),
        _concat_ordered_lines(line, "rank").alias("listed"),
    )
    text = concat_ws(
        "\n",
        render("판매 상위 {length}개 상품", length=size("ranking")),
        render(
            "(판매 기록 {first}~{last}년)",
            first=year_span["first_year"],
            last=year_span["last_year"],
        ),
        "listed",
    )
    return rankings.select(
        render("products:{year}:{season}").alias("topic"), text.alias("text"), "ranking"
    )


def delivery_topic(top_families: DataFrame) -> DataFrame:
    """Build the shipping backlog reply from :func:`~.orders.top_backlog_families`. An empty backlog yields no rows."""
    family_lines = _concat_ordered_lines(
        render("{rank}. {family} {units}개", units=grouped("waiting_qty")), "rank"
    )
    backlog = top_families.groupBy("total_orders", "total_lines").agg(
        family_lines.alias("families"), _collect_ranking("family", "waiting_qty")
    )
    text = render(
        "배송 대기 주문 {orders}건 (품목 {lines}개)\n{families}",
        orders=grouped("total_orders"),
        lines=grouped("total_lines"),
    )
    return backlog.select(lit("delivery").alias("topic"), text.alias("text"), "ranking")


def filter_answerable_questions(routed: DataFrame) -> DataFrame:
    """Return questions from allowed users, with the requested period and an ``asked_at`` cutoff.

    Only runs started by ``asked_at`` are eligible for a question. If ``received_at`` is null, all runs are eligible.
    """
    asked_at = coalesce("received_at", timestamp_seconds(lit(LAST_EPOCH_SECOND)))
    return with_requested_period(
        routed.filter(col("route").isin(ANSWER, EMPTY))
    ).withColumn("asked_at", asked_at)


def reply_to_questions(
    questions: DataFrame,
    runs: DataFrame,
    shared_topics: DataFrame,
    tz: str = SHOP_TIME_ZONE,
    per_question_topics: DataFrame | None = None,
) -> DataFrame:
    """Build the untruncated ``reply`` for each question from :func:`filter_answerable_questions`.

    ``shared_topics`` is bounded by the number of daily runs and calendar periods. ``per_question_topics`` comes from
    :func:`competitor_topics` and grows with the number of questions, so it is never broadcast.

    The ``outcome`` is direct, no_data, or needs_model for an open-ended question. In the last case, the
    reply contains the metrics that a person or a language model would need to answer it.
    """
    intent = col("intent")
    topic = (
        when(col("route") == EMPTY, EMPTY)
        .when(intent.isin(*FIXED_REPLIES), intent)
        .when(intent == "products", render("products:{year}:{season}"))
        .when(intent == "competitor", render("competitor:{message_id}"))
        .when(is_latest_metrics_question(), render("{intent}_latest:{run_id}"))
        .otherwise(render("{intent}:{run_id}"))
    )
    with_topic = with_current_run(questions, runs, "asked_at").withColumn(
        "topic", topic
    )
    is_per_question = (
        lit(False) if per_question_topics is None else intent == "competitor"
    )
    joined = join_lookup(
        with_topic.filter(~is_per_question),
        materialize_if_large(shared_topics),
        ["topic"],
        "message_id",
        "left",
    )
    if per_question_topics is not None:
        per_question_joined = with_topic.filter(is_per_question).join(
            per_question_topics.hint("merge"), "topic", "left"
        )
        joined = joined.unionByName(per_question_joined, allowMissingColumns=True)

    text = coalesce("text", translate_code(col("topic"), FIXED_REPLIES))
    outcome = when(text.isNull(), NO_DATA).when(col("needs_model"), NEEDS_MODEL)
    age_days = datediff(local_date("received_at", tz), "report_date")
    reply = concat_ws(
        "\n",
        when(is_stale(age_days), render(STALE_NOTE, age=age_days)),
        when(intent == "products", blank_to_null("period_label")),
        coalesce(text, lit(NO_DATA_REPLY)),
    )
    return joined.select(
        "message_id",
        "user_id",
        "utterance",
        "intent",
        outcome.otherwise(DIRECT).alias("outcome"),
        "report_date",
        "shop_revenue",
        "ad_roas",
        when(intent == "briefing", col("overall_assessment")).alias("assessment"),
        null_to_empty_array("ranking").alias("ranking"),
        reply.alias("reply"),
    )


def truncate_for_messenger(text: Column) -> Column:
    """Truncate text to the messenger's length limit."""
    return truncate_text(text, REPLY_LENGTH, REPLY_KEPT)


# --- Loading source data and writing replies --------------------------------------------------------------------------

BY_MODEL = "model"


@dataclass(frozen=True)
class Knowledge:
    """Source data for chatbot replies. Stats, campaigns and competitor lists join to ``runs`` on ``run_id``."""

    runs: DataFrame
    stats: DataFrame
    campaigns: DataFrame
    briefings: DataFrame
    competitor_lists: DataFrame
    competitor_analyses: DataFrame
    best_sellers: DataFrame
    backlog: DataFrame

    @classmethod
    def as_logged(
        cls, spark: SparkSession, data_dir: str, tz: str = SHOP_TIME_ZONE
    ) -> "Knowledge":
        """Load the full run history from the input tables, for point-in-time answers to logged questions."""
        daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
            f"{data_dir}/daily_runs.parquet"
        )
        shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
            f"{data_dir}/shop_orders.parquet"
        )
        ad_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
            f"{data_dir}/ad_campaign_rows.parquet"
        )
        model_replies = spark.read.schema(table_schema("model_replies")).parquet(
            f"{data_dir}/model_replies.parquet"
        )
        stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
            f"{data_dir}/stored_sales.parquet"
        )
        oms_orders = spark.read.schema(oms_schema(["prod_name", "qty"])).parquet(
            f"{data_dir}/oms_orders.parquet"
        )
        listing_schema = table_schema("competitor_listings")
        listings = spark.read.schema(listing_schema).parquet(
            f"{data_dir}/competitor_listings.parquet"
        )
        return cls(
            daily_runs,
            materialize(stats_at_run_start(daily_runs, day_orders(shop_orders, tz))),
            campaign_figures(ad_rows),
            briefing_analyses(model_replies),
            competitor_lists_per_run(listings),
            competitor_analyses(model_replies),
            product_topics(stored_sales),
            top_backlog_families(backlog_lines(oms_orders)),
        )

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "Knowledge":
        """Load the current warehouse state, tolerating missing tables.

        Each stored day is treated as a run that is available to every question.
        """
        daily_tables = DailyTables.stored(warehouse)
        backlog_table = warehouse["backlog_families"]

        def with_run_columns(df: DataFrame) -> DataFrame:
            epoch_timestamps = dict.fromkeys(
                ("started_at", "created_at"), timestamp_seconds(lit(0))
            )
            return df.withColumns(
                {"run_id": unix_date("report_date"), **epoch_timestamps}
            )

        recent_stats = materialize(with_run_columns(latest_stats(daily_tables.stats)))
        latest_date = lit(recent_stats.agg(F.max("report_date")).first()[0]).cast(
            "date"
        )
        empty_backlog = backlog_lines(empty_table(warehouse.spark, "oms_orders"))
        return cls(
            with_run_columns(daily_tables.stats.select("report_date")),
            recent_stats,
            with_run_columns(
                daily_tables.campaigns.filter(col("report_date") == latest_date)
            ),
            get_briefing_for_day(daily_tables.briefings).withColumn(
                "report_date", latest_date
            ),
            with_run_columns(daily_tables.competitor_lists),
            daily_tables.competitor_analyses,
            _stored_best_sellers(warehouse),
            (
                backlog_table.read()
                if backlog_table.exists()
                else top_backlog_families(empty_backlog)
            ),
        )

    def replies(
        self,
        routed: DataFrame,
        model: LanguageModel | None = None,
        tz: str = SHOP_TIME_ZONE,
    ) -> DataFrame:
        """Build a reply to each routed question from an allowed user, truncated to the messenger's length limit.

        Open-ended questions are answered by ``model``, falling back to the relevant metrics if it is absent or fails.
        The model receives those metrics untruncated.
        """
        questions = materialize(filter_answerable_questions(routed))
        per_run_topics = run_topics(self.stats, self.campaigns, self.briefings)
        topic_dfs = [per_run_topics, self.best_sellers, delivery_topic(self.backlog)]
        competitor_questions = filter_by_intent(questions, "competitor")
        per_question_topics = None
        if not competitor_questions.isEmpty():
            competitor_inputs = (
                self.runs,
                self.competitor_lists,
                self.competitor_analyses,
            )
            texts = competitor_texts(
                competitor_questions,
                *competitor_inputs,
                None if model else REPLY_LENGTH,
            )
            per_question_topics = competitor_topics(texts)
        shared_topics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), topic_dfs
        )
        replies = reply_to_questions(
            questions, self.runs, shared_topics, tz, per_question_topics
        )
        if model:
            replies = _with_model_answers(materialize(replies), model)
        return replies.withColumn("reply", truncate_for_messenger(col("reply")))


def answer_chat(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    model: LanguageModel | None = None,
    as_asked: bool = False,
    rules: IntentRules = INTENT_RULES,
    tz: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Overwrite ``chat_replies`` with a reply to every logged question from an allowed user.

    Replies use the warehouse tables by default. With ``as_asked``, they use the input tables as of each question.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    allowed_users = spark.read.schema(table_schema("allowed_users")).parquet(
        f"{data_dir}/allowed_users.parquet"
    )
    knowledge = (
        Knowledge.as_logged(spark, data_dir, tz)
        if as_asked
        else Knowledge.stored(warehouse)
    )
    table = warehouse["chat_replies"]
    table.replace(
        knowledge.replies(routed_questions(messages, allowed_users, rules), model, tz)
    )
    return table.read()


def answer_new_messages(
    routed: DataFrame, warehouse: Warehouse, model: LanguageModel | None = None
) -> None:
    """Insert missing answers into ``chat_answers`` using current warehouse data. Existing answers are never updated."""
    table = warehouse["chat_answers"]
    questions = routed.filter(col("route") == ANSWER).withColumn(
        "received_at", lit(None).cast("timestamp")
    )
    if table.exists():
        questions = questions.join(table.read().hint("merge"), table.keys, "left_anti")
    table.upsert(Knowledge.stored(warehouse).replies(questions, model))


def answer_questions(
    warehouse: Warehouse,
    texts: Sequence[str],
    asked_at: datetime,
    model: LanguageModel | None = None,
    rules: IntentRules = INTENT_RULES,
    tz: str = SHOP_TIME_ZONE,
) -> DataFrame:
    """Answer ad hoc questions from the warehouse, bypassing the user allowlist. ``message_id`` starts at 1."""
    messages = warehouse.spark.range(1).select(
        posexplode(lit(list(texts))).alias("position", "said")
    )
    routed = messages.select(
        (col("position") + 1).alias("message_id"),
        lit(asked_at).alias("received_at"),
        lit(UNKNOWN_USER).alias("user_id"),
        strip("said").alias("utterance"),
    ).withColumn("route", allowed_route())
    return (
        Knowledge.stored(warehouse)
        .replies(classify_messages(routed, rules), model, tz)
        .drop("user_id")
    )


def _stored_best_sellers(warehouse: Warehouse) -> DataFrame:
    """Return the best-seller replies, cached per sales table version because ranking requires a full scan."""
    sales_table = warehouse["product_sales"]
    cache_table = warehouse["best_seller_replies"]
    if not sales_table.exists():
        return product_topics(empty_table(warehouse.spark, "stored_sales"))
    version = lit(sales_table.versions.current().number)
    if (
        not cache_table.exists()
        or cache_table.read().filter(col("sales_version") == version).isEmpty()
    ):
        # A concurrent process may refresh the cache first; its result is equally valid.
        with suppress(FileExistsError):
            cache_table.replace(
                product_topics(sales_table.read()).withColumn("sales_version", version)
            )
    return cache_table.read().drop("sales_version")


def _with_model_answers(replies: DataFrame, model: LanguageModel) -> DataFrame:
    """Answer open-ended questions with the model, deduplicating prompts by question text and metrics."""
    needs_model = col("outcome") == NEEDS_MODEL
    has_answer = col("answer").isNotNull()
    join_keys = ["utterance", "reply"]
    prompt = render(QUESTION_PROMPT, figures=col("reply"))
    prompts = (
        replies.filter(needs_model)
        .select(*join_keys)
        .distinct()
        .withColumn("prompt", prompt)
    )
    with_answers = join_lookup(
        replies.filter(needs_model),
        materialize(ask_model(prompts, model)),
        join_keys,
        "message_id",
    )

    outcome = when(has_answer, BY_MODEL).otherwise(col("outcome"))
    reply = when(has_answer, strip("answer")).otherwise(col("reply"))
    updated_replies = with_answers.withColumns({"reply": reply, "outcome": outcome})
    return replies.filter(~needs_model).unionByName(
        updated_replies.select(*replies.columns)
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def product_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each best-seller question with the top ten products for the requested period.

    Returns one row per question and rank. A period without sales yields a single row with rank 0.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    allowed_users = spark.read.schema(table_schema("allowed_users")).parquet(
        f"{data_dir}/allowed_users.parquet"
    )
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    questions = routed_questions(messages, allowed_users)
    return answer_product_questions(questions, stored_sales)


def metric_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer revenue and ad questions from the metrics that were current when they were asked.

    Returns one row per question, with its ``outcome`` (direct, needs_model or no_data) and the age of the metrics.
    """
    messages = spark.read.schema(table_schema("chat_messages")).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    allowed_users = spark.read.schema(table_schema("allowed_users")).parquet(
        f"{data_dir}/allowed_users.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    questions = routed_questions(messages, allowed_users)
    run_stats = stats_at_run_start(daily_runs, day_orders(shop_orders))
    return answer_metric_questions(questions, daily_runs, run_stats)


def chat_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the reply text for every question from an allowed user.

    Returns one row per question, within the messenger's length limit. Open-ended questions get the relevant metrics.
    """
    replies = answer_chat(spark, data_dir, Warehouse.temporary(spark), as_asked=True)
    return replies.select(
        "message_id",
        "user_id",
        "utterance",
        "intent",
        "outcome",
        "report_date",
        "reply",
    )


# --- Equivalent DuckDB SQL, used as the reference in tests ------------------------------------------------------------

PRODUCT_QUESTION_ANSWERS = f"""
WITH {ROUTED_MESSAGES}, questions AS (
    SELECT periods.* FROM routed JOIN periods USING (message_id) WHERE route = 'answer' AND intent = 'products'
), best AS (
    SELECT year, season, product, sum(qty)::BIGINT AS total_qty, sum(qty * price)::BIGINT AS total_revenue,
        row_number() OVER (PARTITION BY year, season ORDER BY sum(qty) DESC, product)::INT AS rank
    FROM (SELECT DISTINCT year, season FROM questions)
    JOIN stored_sales ON (year IS NULL OR year = year(order_date)) AND (season IS NULL OR season = {SEASON})
    GROUP BY year, season, product QUALIFY rank <= 10
)
SELECT message_id, coalesce(rank, 0) AS rank, period_label, {shortened("product", 55)} AS short_name, total_qty,
    total_revenue,
    (SELECT year(min(order_date))::INT FROM stored_sales) AS first_year,
    (SELECT year(max(order_date))::INT FROM stored_sales) AS last_year
FROM questions q LEFT JOIN best ON q.year IS NOT DISTINCT FROM best.year AND q.season IS NOT DISTINCT
FROM best.season"""

METRIC_QUESTION_ANSWERS = f"""
WITH {ROUTED_MESSAGES}, {STATS}, questions AS (
    SELECT *, (
        SELECT first(run_id ORDER BY report_date DESC, run_id DESC) FROM daily_runs WHERE started_at <= received_at
    ) AS run_id
    FROM routed WHERE route = 'answer' AND intent IN ('shop', 'ads')
), judged AS (
    SELECT *, (message_date - report_date)::INT AS age_days,
        intent = 'shop' AND regexp_matches(utterance, '어제|오늘|최근|매출|주문') AND shop_revenue > 0 AS for_shop,
        intent = 'ads' AND regexp_matches(utterance, 'ROAS|roas') AND NOT contains(utterance, '캠페인')
            AND run_id IS NOT NULL AS for_ads
    FROM questions LEFT JOIN run_stats USING (run_id)
)
SELECT message_id, intent,
    CASE WHEN run_id IS NULL THEN 'no_data' WHEN for_shop OR for_ads THEN 'direct' ELSE 'needs_model' END AS outcome,
    report_date, age_days, age_days >= 2 AS stale,
    if(for_shop, shop_order_count, NULL) AS shop_order_count, if(for_shop, shop_revenue, NULL) AS shop_revenue,
    if(for_shop, shop_aov, NULL) AS shop_aov, if(for_shop, shop_roas, NULL) AS shop_roas,
    if(for_ads, spend, NULL) AS spend, if(for_ads, ad_roas, NULL) AS ad_roas,
    if(for_ads, ad_purchases, NULL) AS ad_purchases, if(for_ads, ad_cpa, NULL) AS ad_cpa,
    if(for_ads, {band("judged.ad_roas")}, NULL) AS roas_band
FROM judged"""
