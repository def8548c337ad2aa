"""Daily outputs: summary lines, digests, HTML reports and context records for LLM analysis."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    datediff,
    format_string,
    lit,
    max_by,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from storetally import markup
from storetally.ads import (
    CAMPAIGN_COLUMNS,
    spend_sort_order,
    campaign_metrics,
    format_metrics,
    roas_band,
    top_campaigns,
    week_to_date_metrics,
)
from storetally.analyses import (
    briefing_analyses,
    get_briefing_for_day,
    competitor_analyses,
    decode_lists,
    encode_lists,
)
from storetally.columns import (
    SHOP_TIME_ZONE,
    collect_in_order,
    escape_html,
    fixed_decimals,
    grouped,
    is_stale,
    format_and_join,
    blank_to_null,
    null_to_blank,
    null_to_empty_array,
    render,
    shortest_decimal,
    ungrouped,
)
from storetally.competitors import (
    SNAPSHOT_KEY,
    best_sellers_text,
    competitor_lists,
    competitor_products,
    discount_tag,
    collect_product_lists,
    new_products_text,
)
from storetally.daily import (
    AS_OF,
    SHOP_FIGURES,
    daily_stats,
    day_orders,
    latest_stats,
    order_gap,
    recent_stats,
    nullable_shop_metrics,
)
from storetally.inputs import empty_table, filter_report_day, table_schema
from storetally.markup import ENTRIES_PER_PAGE
from storetally.scaling import add_row_numbers, collect_ordered_lists
from storetally.shared_sql import (
    CAMPAIGNS,
    PRODUCTS,
    REPLIES,
    NULLABLE_SHOP_METRICS,
    STATS,
    WEEKS,
    band,
    format_thousands,
)
from storetally.storage import (
    DATE_PARTITIONED_TABLES,
    Warehouse,
    checkpoint,
    read_json,
    create_scratch_dir,
    write_documents,
    write_json,
)

log = logging.getLogger(__name__)

# --- Text summaries and context records -------------------------------------------------------------------------------

DIGEST_CAMPAIGNS = 3
CAMPAIGN_NAME_LENGTH = 20
ACCOUNT_FIGURES = (
    "spend",
    "ad_roas",
    "ad_purchases",
    "ad_cpa",
    "clicks",
    "impressions",
    "ctr",
    "add_to_cart",
)

# Summary line templates for days with shop orders, with ad purchases only, and with neither.
SUMMARY_LINES = {
    "shop": (
        "어제 {spend}원 광고비 집행 · 실제 주문 {shop_order_count}건 · 실제 매출 {shop_revenue}원 · "
        "객단가 {shop_aov}원 · 광고 ROAS {ad_roas}x"
    ),
    "ads": (
        "어제 {spend}원 광고비로 {ad_purchases}명이 구매했고, 1명당 {ad_cpa}원 들었으며, "
        "광고비 대비 {ad_roas}배 매출 발생 (매출 {ad_revenue}원)"
    ),
    "clicks": "어제 {spend}원 광고비 집행 · 클릭수 {clicks}회",
}

# Display formatters for daily and campaign metrics.
FIGURE_FORMATS = {
    **dict.fromkeys(
        (
            "spend",
            "cpa",
            "ad_cpa",
            "ad_revenue",
            "clicks",
            "impressions",
            "add_to_cart",
        ),
        grouped,
    ),
    **dict.fromkeys(("shop_order_count", "shop_revenue", "shop_aov"), grouped),
    **dict.fromkeys(("purchases", "ad_purchases"), ungrouped),
    **dict.fromkeys(("roas", "ad_roas", "shop_roas"), shortest_decimal),
}


def render_metrics_template(template: str, **values: Column) -> Column:
    """Render a template with :func:`~.columns.render`, applying the default format to known metrics."""
    metrics = {
        name: formatter(name)
        for name, formatter in FIGURE_FORMATS.items()
        if f"{{{name}}}" in template
    }
    return render(template, **{**metrics, **values})


def summary_basis_column() -> Column:
    """Select the basis for a day's summary, in priority order: shop orders, ad purchases, clicks."""
    return (
        when(col("has_shop"), "shop")
        .when(col("ad_purchases") > 0, "ads")
        .otherwise("clicks")
    )


def format_summary_line() -> Column:
    """Format a day's metrics as a one-line summary."""
    basis = summary_basis_column()
    return coalesce(
        *(
            when(basis == name, render_metrics_template(template))
            for name, template in SUMMARY_LINES.items()
        )
    )


def build_daily_summary_lines(stats: DataFrame) -> DataFrame:
    """Return the one-line summary and its ``basis`` for each day."""
    return stats.select(
        "report_date",
        summary_basis_column().alias("basis"),
        format_summary_line().alias("line"),
    )


def _select_headline_metrics(stats: DataFrame) -> DataFrame:
    band = roas_band(col("ad_roas")).alias("roas_band")
    return stats.select(
        "report_date",
        "spend",
        "ad_roas",
        band,
        "ad_purchases",
        "ad_cpa",
        *nullable_shop_metrics(),
    )


def format_top_campaigns(
    campaigns: DataFrame, limit: int, date_col: str = "report_date"
) -> DataFrame:
    """Format each day's ``top_campaigns`` as text, one campaign per line."""
    line = render_metrics_template(
        "{name} / {spend}원 / ROAS {roas}x",
        name=substring("campaign_name", 1, CAMPAIGN_NAME_LENGTH),
    )
    lines = array_join(collect_in_order(line, "rank"), "\n")
    return (
        top_campaigns(campaigns, limit, date_col)
        .groupBy(date_col)
        .agg(lines.alias("top_campaigns"))
    )


def build_daily_digests(
    stats: DataFrame, campaigns: DataFrame, competitor_analyses: DataFrame
) -> DataFrame:
    """Return each day's messenger digest and its source values. Sections without data are omitted."""
    highlights = (
        competitor_analyses.filter(col("highlight") != "")
        .groupBy("report_date")
        .agg(max_by("highlight", "reply_id").alias("highlight"))
    )
    daily_df = (
        _select_headline_metrics(stats)
        .join(format_top_campaigns(campaigns, DIGEST_CAMPAIGNS), "report_date", "left")
        .join(highlights, "report_date", "left")
    )
    digest = concat_ws(
        "\n\n",
        render("{report_date} 일일 브리핑"),
        render_metrics_template(
            "■ 광고\n광고비 {spend}원 · ROAS {ad_roas}x ({roas_band})\n구매 {bought}건 · 구매당 비용 {ad_cpa}원",
            bought=regexp_replace(shortest_decimal("ad_purchases"), r"\.0\z", ""),
        ),
        render_metrics_template(
            "■ 쇼핑몰\n주문 {shop_order_count}건 · 매출 {shop_revenue}원 · 객단가 {shop_aov}원"
        ),
        render("■ 지출 상위 캠페인\n{lines}", lines=blank_to_null("top_campaigns")),
        render("■ 경쟁사\n{highlight}"),
    )
    return daily_df.withColumns(
        {"top_campaigns": null_to_blank("top_campaigns"), "digest": digest}
    )


def build_latest_briefing(
    stats: DataFrame, briefings: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest day's metrics and their age with the latest commentary, which may be from a different day."""
    commentary = get_briefing_for_day(briefings).select(
        struct(
            col("report_date").alias("analysis_date"),
            "overall_assessment",
            "optimization_suggestions",
        )
    )
    age = datediff(lit(as_of), "report_date")
    latest_df = _select_headline_metrics(latest_stats(stats, 1)).withColumns(
        {"age_days": age, "stale": is_stale(age)}
    )
    return latest_df.withColumn("commentary", commentary.scalar()).select(
        *latest_df.columns, "commentary.*"
    )


def build_campaign_struct() -> Column:
    """Build the struct of campaign fields included in the LLM context."""
    return struct(
        col("campaign_name").alias("name"),
        "spend",
        "roas",
        "purchases",
        "clicks",
        "impressions",
        "ctr",
    )


def build_daily_context(stats: DataFrame) -> DataFrame:
    """Return each day's ad metrics, week-to-date metrics (``week``), and shop metrics if it had orders."""
    week_to_date = (
        week_to_date_metrics(
            stats.withColumnsRenamed({"ad_purchases": "purchases", "ad_roas": "roas"})
        )
        .groupBy("report_date")
        .agg(
            sort_array(
                collect_list(struct("ad_date", "spend", "purchases", "roas"))
            ).alias("week")
        )
    )
    daily_df = stats.join(week_to_date, "report_date", "left")
    return daily_df.select(
        "report_date",
        *ACCOUNT_FIGURES,
        null_to_empty_array("week").alias("week"),
        *nullable_shop_metrics(),
    )


def build_context_records(stats: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Build one LLM context record per day: the :func:`build_daily_context` columns plus all of its campaigns."""
    campaign_lists = collect_ordered_lists(
        campaigns, "report_date", build_campaign_struct(), "seq", "campaigns"
    )
    daily_df = build_daily_context(stats).join(campaign_lists, "report_date", "left")
    return daily_df.select(
        "report_date",
        *ACCOUNT_FIGURES,
        null_to_empty_array("campaigns").alias("campaigns"),
        "week",
        *SHOP_FIGURES,
    )


def compare_with_shop(product_lists: DataFrame, stats: DataFrame) -> DataFrame:
    """Format each brand's daily product lists as text and join the shop's metrics for that day."""
    formatted_lists = product_lists.withColumns(
        {
            "best_sellers": best_sellers_text("best_sellers"),
            "new_products": new_products_text("new_products"),
        }
    )
    # One row per calendar day, so safe to broadcast.
    shop_stats = broadcast(
        stats.select(
            "report_date", "spend", "ad_roas", "shop_order_count", "shop_revenue"
        )
    )
    return formatted_lists.join(shop_stats, "report_date", "left").fillna(0)


# --- Daily HTML report ------------------------------------------------------------------------------------------------

SHOP_CELLS = markup.render_metrics_table(
    "쇼핑몰",
    {
        "주문": "{shop_order_count}건",
        "광고 구매 대비": "{gap}건",
        "매출": "₩{shop_revenue}",
        "객단가": "₩{shop_aov}",
        "실제 ROAS": "{shop_roas}x",
    },
)
AD_CELLS = markup.render_metrics_table(
    "광고",
    {
        "광고비": "₩{spend}",
        "ROAS": "{ad_roas}x ({band})",
        "구매": "{ad_purchases}건",
        "장바구니": "{add_to_cart}건",
        "CPA": "₩{ad_cpa}",
        "클릭": "{clicks}",
        "CTR": "{ctr}%",
    },
)
CAMPAIGN_CELLS = {
    "캠페인": "{name}",
    "지출": "{spend_text}",
    "ROAS": "{roas}x ({band})",
    "구매": "{purchases_text}",
    "CPA": "{cpa_text}",
    "노출": "{impressions}",
    "CTR": "{ctr_text}",
}
# Paginated sections, mapped to their title and page body template.
SECTIONS = {
    "campaigns": (
        "캠페인",
        markup.table("지출 순", CAMPAIGN_CELLS, "{campaigns_html}"),
    ),
    "brands": ("경쟁사", "{brands_html}"),
}
PART_LINK = '<p><a href="{file}">{page}쪽</a></p><iframe src="{file}" loading="lazy" width="100%" height="600"></iframe>'


def _render_paragraph(label: str, column: str) -> Column:
    return render(
        f"<p><b>{label}</b> {{text}}</p>", text=blank_to_null(escape_html(column))
    )


def _render_list(label: str, column: str, item: Callable[[Column], Column]) -> Column:
    items = format_and_join(
        column, lambda entry: render("<li>{item}</li>", item=item(entry)), ""
    )
    return render(f"<h4>{label}</h4><ol>{{items}}</ol>", items=blank_to_null(items))


def _make_titled_item_renderer(title: str, detail: str) -> Callable[[Column], Column]:
    return lambda entry: render(
        "<b>{a}</b> {b}", a=escape_html(entry[title]), b=escape_html(entry[detail])
    )


def _render_product(product: Column) -> Column:
    return render(
        "{name} ₩{price} {discount} · 리뷰 {reviews}개 ({score}점)",
        name=escape_html(product["name"]),
        price=grouped(product["price"]),
        discount=discount_tag(product["sale_rate"]),
        reviews=grouped(product["review_count"]),
        score=shortest_decimal(product["review_score"]),
    )


def _render_overview() -> Column:
    commentary = concat_ws(
        "",
        _render_paragraph("총평", "overall_assessment"),
        _render_list(
            "이번 주 흐름",
            "weekly_trends",
            _make_titled_item_renderer("title", "description"),
        ),
        _render_list(
            "실행 항목", "action_items", _make_titled_item_renderer("action", "reason")
        ),
        _render_list("최적화 제안", "optimization_suggestions", escape_html),
    )
    return concat_ws(
        "\n",
        render("<p>{line}</p>", line=format_summary_line()),
        when(
            col("has_shop"),
            render_metrics_template(SHOP_CELLS, gap=format_string("%+,d", order_gap())),
        ),
        render_metrics_template(
            AD_CELLS, band=roas_band(col("ad_roas")), ctr=fixed_decimals("ctr", 2)
        ),
        render("<h2>분석</h2>{text}", text=blank_to_null(commentary)),
    )


def _render_campaign_row() -> Column:
    row_template = markup.render_table_row(CAMPAIGN_CELLS.values())
    return render_metrics_template(
        row_template, name=escape_html("campaign_name"), band=roas_band(col("roas"))
    )


def _render_brand_section() -> Column:
    return concat_ws(
        "",
        render("<h3>{name}</h3>", name=escape_html("brand")),
        _render_paragraph("핵심", "highlight"),
        _render_list("인기 상품", "best_sellers", _render_product),
        _render_list("신상품", "new_products", _render_product),
        _render_paragraph("강점", "strength"),
        _render_paragraph("우리의 기회", "gap"),
        _render_paragraph("추천 조치", "immediate_action"),
        _render_list(
            "눈여겨볼 상품",
            "benchmark_products",
            _make_titled_item_renderer("name", "reason"),
        ),
    )


def render_report_documents(
    stats: DataFrame,
    campaigns: DataFrame,
    briefings: DataFrame,
    product_lists: DataFrame,
    analyses: DataFrame,
    entries_per_page: int = ENTRIES_PER_PAGE,
) -> DataFrame:
    """Render one main ``document`` per day with metrics and commentary, plus the pages it links to and embeds.

    The campaign table and competitor section are paginated at ``entries_per_page`` ``entries`` per page. This bounds
    the document size a task must hold without truncating data, and the layout is the same for any data volume.
    """
    ranked = add_row_numbers(
        checkpoint(campaigns.select(*CAMPAIGN_COLUMNS)),
        spend_sort_order(),
        within=["report_date"],
    )
    brands = add_row_numbers(
        checkpoint(product_lists.join(analyses, SNAPSHOT_KEY, "full")),
        ["brand"],
        within=["report_date"],
    )
    sections = {
        "campaigns": (format_metrics(ranked), _render_campaign_row()),
        "brands": (brands, _render_brand_section()),
    }
    overviews = checkpoint(
        stats.join(briefings, "report_date", "left").select(
            "report_date", _render_overview().alias("overview")
        )
    )
    # One row per report day, so safe to broadcast.
    pages = markup.paginate(sections, "report_date", entries_per_page).join(
        broadcast(overviews), "report_date", "left_semi"
    )
    pages = checkpoint(pages)

    page_counts = pages.groupBy("report_date").agg(
        *(count_if(col(name) > 0).alias(name) for name in SECTIONS)
    )
    reports = overviews.join(page_counts, "report_date", "left").select(
        "report_date",
        lit("report").alias("section"),
        lit(1).alias("page"),
        render("report_{report_date}.html").alias("file_name"),
        markup.document(
            render("{report_date} 일일 보고서"),
            "overview",
            *map(_render_part_links, SECTIONS),
        ).alias("document"),
    )
    parts = [_render_parts(pages, section) for section in SECTIONS]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), [*parts, reports]
    )


def _part_file_name(section: str, page: Column) -> Column:
    return render(f"report_{{report_date}}_{section}_{{page}}.html", page=page)


def _render_parts(pages: DataFrame, section: str) -> DataFrame:
    title, body = SECTIONS[section]
    return pages.filter(col(section) > 0).select(
        "report_date",
        lit(section).alias("section"),
        "page",
        _part_file_name(section, col("page")).alias("file_name"),
        col(section).alias("entries"),
        markup.document(
            render(f"{{report_date}} {title} {{page}}쪽"), render(body)
        ).alias("document"),
    )


def _render_part_links(section: str) -> Column:
    def render_link(page: Column) -> Column:
        return render(PART_LINK, file=_part_file_name(section, page), page=page)

    links = format_and_join(sequence(lit(1), section), render_link, "\n")
    return when(
        col(section) > 0,
        render(f"<h2>{SECTIONS[section][0]}</h2>{{links}}", links=links),
    )


# --- Table loading and file export ------------------------------------------------------------------------------------

# Export paths, relative to the output directory.
REPORTS_EXPORT = "reports"
DIGESTS_EXPORT = "digests.json"
CONTEXT_EXPORT = "analysis_context.json"


@dataclass(frozen=True)
class DailyTables:
    """The five source datasets for reports, digests and prompts."""

    stats: DataFrame
    campaigns: DataFrame
    briefings: DataFrame
    competitor_lists: DataFrame
    competitor_analyses: DataFrame

    @classmethod
    def computed(
        cls,
        spark: SparkSession,
        data_dir: str,
        day: date | None = None,
        tz: str = SHOP_TIME_ZONE,
    ) -> "DailyTables":
        """Compute the datasets from the input tables, for one report day or all days."""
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
        listing_schema = table_schema("competitor_listings")
        listings = spark.read.schema(listing_schema).parquet(
            f"{data_dir}/competitor_listings.parquet"
        )
        return cls(
            daily_stats(daily_runs, day_orders(shop_orders, tz)),
            campaign_metrics(ad_rows, daily_runs),
            briefing_analyses(model_replies),
            competitor_lists(listings, daily_runs),
            competitor_analyses(model_replies),
        )._of_day(day)

    @classmethod
    def stored(cls, warehouse: Warehouse, day: date | None = None) -> "DailyTables":
        """Load the stored daily job and LLM outputs, for one report day or all days. Missing tables read as empty."""

        def read_or_default(name: str, default_df: DataFrame) -> DataFrame:
            table = warehouse[name]
            if not table.exists():
                return default_df
            return (
                table.read_between(day, day)
                if day and name in DATE_PARTITIONED_TABLES
                else table.read()
            )

        make_empty = partial(empty_table, warehouse.spark)
        runs = make_empty("daily_runs")
        replies = make_empty("model_replies")
        empty_lists = competitor_lists(make_empty("competitor_listings"), runs)
        empty_briefings = encode_lists(briefing_analyses(replies))
        return cls(
            read_or_default(
                "daily_stats", daily_stats(runs, day_orders(make_empty("shop_orders")))
            ),
            read_or_default(
                "campaigns", campaign_metrics(make_empty("ad_campaign_rows"), runs)
            ),
            decode_lists(read_or_default("briefing_analysis", empty_briefings)),
            collect_product_lists(
                read_or_default("competitor_products", competitor_products(empty_lists))
            ),
            read_or_default("competitor_analysis", competitor_analyses(replies)),
        )._of_day(day)

    def _of_day(self, day: date | None) -> "DailyTables":
        if day is None:
            return self
        return DailyTables(
            *(
                filter_report_day(getattr(self, field.name), day)
                for field in fields(self)
            )
        )


def write_reports(
    tables: DailyTables, output: str, name: str = REPORTS_EXPORT
) -> DataFrame:
    """Write each day's HTML report and return the documents with their file names."""
    documents = render_report_documents(
        tables.stats,
        tables.campaigns,
        tables.briefings,
        tables.competitor_lists,
        tables.competitor_analyses,
    )
    log.info("reports written to %s", write_documents(documents, output, name))
    return documents


def export_digests(
    tables: DailyTables, output: str, name: str = DIGESTS_EXPORT
) -> DataFrame:
    """Export each day's ``digest`` as JSON Lines for a messenger client to send, and return the exported rows."""
    digests = build_daily_digests(
        tables.stats, tables.campaigns, tables.competitor_analyses
    ).select("report_date", "digest")
    export_dir = write_json(digests, output, name)
    log.info("digests written to %s", export_dir)
    return read_json(digests.sparkSession, export_dir, digests.schema)


def export_analysis_context(
    stats: DataFrame, campaigns: DataFrame, output: str
) -> DataFrame:
    """Export each day's LLM context record as JSON Lines and return the exported rows."""
    context = build_context_records(stats, campaigns)
    export_dir = write_json(context, output, CONTEXT_EXPORT)
    log.info("analysis context written to %s", export_dir)
    return read_json(context.sparkSession, export_dir, context.schema)


# --- Named queries ----------------------------------------------------------------------------------------------------


def analysis_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each day's LLM context record and read it back.

    One row per report day: ad metrics, all campaigns, week-to-date metrics, and shop metrics if there were orders.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    campaign_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    stats = daily_stats(daily_runs, day_orders(shop_orders))
    campaigns = campaign_metrics(campaign_rows, daily_runs)
    return export_analysis_context(
        stats, campaigns, create_scratch_dir(spark, "export")
    )


def daily_summary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day in one line.

    One row per report day. The summary is based on shop orders, falling back to ad purchases and then clicks.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    stats = daily_stats(daily_runs, day_orders(shop_orders))
    return build_daily_summary_lines(stats)


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's messenger digest.

    One row per report day: the digest text with its metrics, top campaigns and competitor highlight.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    campaign_rows = spark.read.schema(table_schema("ad_campaign_rows")).parquet(
        f"{data_dir}/ad_campaign_rows.parquet"
    )
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    stats = daily_stats(daily_runs, day_orders(shop_orders))
    campaigns = campaign_metrics(campaign_rows, daily_runs)
    brand_analyses = competitor_analyses(model_replies)
    return build_daily_digests(stats, campaigns, brand_analyses)


def latest_briefing(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest day's metrics, their age and the latest commentary.

    At most one row. The commentary may be from a different day, so both dates are included.
    """
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    model_replies = spark.read.schema(table_schema("model_replies")).parquet(
        f"{data_dir}/model_replies.parquet"
    )
    stats = recent_stats(daily_runs, shop_orders, 1)
    briefings = briefing_analyses(model_replies)
    return build_latest_briefing(stats, briefings, as_of)


def daily_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HTML report for every day and return the documents.

    One row per file: each day's main document and the campaign and competitor pages it embeds.
    """
    return write_reports(
        DailyTables.computed(spark, data_dir), create_scratch_dir(spark, "export")
    )


def competitor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each competitor's daily product lists with the shop's own metrics.

    One row per day and brand, with the lists formatted as text. Used as input for LLM analysis.
    """
    daily_runs = spark.read.schema(table_schema("daily_runs")).parquet(
        f"{data_dir}/daily_runs.parquet"
    )
    listings = spark.read.schema(table_schema("competitor_listings")).parquet(
        f"{data_dir}/competitor_listings.parquet"
    )
    shop_orders = spark.read.schema(table_schema("shop_orders")).parquet(
        f"{data_dir}/shop_orders.parquet"
    )
    product_lists = competitor_lists(listings, daily_runs)
    stats = daily_stats(daily_runs, day_orders(shop_orders))
    return compare_with_shop(product_lists, stats)


# --- DuckDB reference queries used by the tests -----------------------------------------------------------------------

COMPETITOR_COMPARISON = f"""
WITH {STATS}, {PRODUCTS}, texts AS (
    SELECT report_date, brand,
        string_agg(
            rank || '. ' || name || ' / ' || {format_thousands("price")} || '원 / 리뷰 ' || {format_thousands("review_count")}
                || '개 (' || review_score || '점)', chr(10) ORDER BY rank
        ) FILTER (product_type = 'best_seller') AS best,
        string_agg(name || '(' || {format_thousands("price")} || '원)', ' · ' ORDER BY rank) FILTER (product_type = 'new_product')
            AS newest
    FROM products GROUP BY report_date, brand
)
SELECT report_date, brand, coalesce(best, '데이터 없음') AS best_sellers, coalesce(newest, '없음') AS new_products,
    spend, ad_roas, shop_order_count, shop_revenue
FROM (SELECT DISTINCT report_date, brand FROM listings)
LEFT JOIN texts USING (report_date, brand) JOIN stats USING (report_date)"""

ANALYSIS_CONTEXT = f"""
WITH {STATS}, {CAMPAIGNS}, {WEEKS}, listed AS (
    SELECT report_date,
        list(struct_pack(name := campaign_name, spend, roas, purchases, clicks, impressions,
            ctr) ORDER BY seq) AS entries
    FROM campaigns GROUP BY report_date
), trends AS (
    SELECT report_date, list(struct_pack(ad_date, spend, purchases, roas) ORDER BY ad_date) AS entries
    FROM weeks GROUP BY report_date
)
SELECT report_date, spend, ad_roas, ad_purchases, ad_cpa, clicks, impressions, ctr, add_to_cart,
    coalesce(listed.entries, []) AS campaigns, coalesce(trends.entries, []) AS week, {NULLABLE_SHOP_METRICS}
FROM stats LEFT JOIN listed USING (report_date) LEFT JOIN trends USING (report_date)"""

DAILY_SUMMARY_LINE = f"""
WITH {STATS}
SELECT report_date, CASE WHEN shop_order_count > 0 THEN 'shop'
    WHEN ad_purchases > 0 THEN 'ads' ELSE 'clicks' END AS basis,
    '어제 ' || {format_thousands("spend")} || CASE basis
        WHEN 'shop' THEN '원 광고비 집행 · 실제 주문 ' || {format_thousands("shop_order_count")} || '건 · 실제 매출 '
            || {format_thousands("shop_revenue")} || '원 · 객단가 ' || {format_thousands("shop_aov")} || '원 · 광고 ROAS ' || ad_roas || 'x'
        WHEN 'ads' THEN '원 광고비로 ' || printf('%.0f', ad_purchases) || '명이 구매했고, 1명당 ' || {format_thousands("ad_cpa")}
            || '원 들었으며, 광고비 대비 ' || ad_roas || '배 매출 발생 (매출 ' || {format_thousands("purchase_value")} || '원)'
        ELSE '원 광고비 집행 · 클릭수 ' || {format_thousands("clicks")} || '회' END AS line
FROM stats"""

DAILY_DIGEST_VALUES = f"""
WITH {STATS}, {CAMPAIGNS}, {REPLIES}, leaders AS (
    SELECT report_date,
        string_agg(
            left(campaign_name, 20) || ' / ' || {format_thousands("spend")} || '원 / ROAS ' || roas || 'x', chr(10)
            ORDER BY spend DESC, seq
        ) AS lines
    FROM (SELECT * FROM campaigns QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY spend DESC, seq) <= 3)
    GROUP BY report_date
), highlights AS (
    SELECT report_date, arg_max(highlight, reply_id) AS highlight
    FROM competitor_analyses WHERE highlight <> '' GROUP BY report_date
)
SELECT report_date, spend, ad_roas, {band("ad_roas")} AS roas_band, ad_purchases, ad_cpa, {NULLABLE_SHOP_METRICS},
    coalesce(lines, '') AS top_campaigns, highlight
FROM stats LEFT JOIN leaders USING (report_date) LEFT JOIN highlights USING (report_date)"""

LATEST_BRIEFING = f"""
WITH {STATS}, {REPLIES}, commentary AS (
    SELECT report_date AS analysis_date, overall_assessment, optimization_suggestions
    FROM briefings ORDER BY report_date DESC LIMIT 1
)
SELECT report_date, spend, ad_roas, {band("ad_roas")} AS roas_band, ad_purchases, ad_cpa, {NULLABLE_SHOP_METRICS},
    (DATE '2025-07-02' - report_date)::INT AS age_days, age_days >= 2 AS stale, commentary.*
FROM stats LEFT JOIN commentary ON true ORDER BY report_date DESC LIMIT 1"""
