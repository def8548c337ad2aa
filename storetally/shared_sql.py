"""DuckDB SQL expressions and CTEs shared by multiple queries."""

import json

AMOUNT_TIER = """CASE WHEN {0} < 100000 THEN '10만원미만' WHEN {0} < 200000 THEN '10-20만원'
    WHEN {0} < 300000 THEN '20-30만원' WHEN {0} < 400000 THEN '30-40만원' ELSE '40만원이상' END"""


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def number(text: str) -> str:
    """Parse a plain decimal string as a double, defaulting to 0."""
    return rf"if(regexp_full_match({text}, '[+-]?\d+(\.\d+)?'), try_cast({text} AS DOUBLE), 0)"


def parse_date(text: str) -> str:
    """Parse a yyyy-MM-dd string as a date, or return null if it is invalid."""
    return rf"if(regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001', try_cast({text} AS DATE), NULL)"


def shop_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC+9 date, or return null if the value is not positive."""
    return f"if({epoch_seconds} > 0, DATE '1970-01-01' + (({epoch_seconds} + 32400) // 86400)::INT, NULL)"


def round_two_decimals(value: str) -> str:
    """Round a double's exact binary value to two decimal places."""
    return f"printf('%.2f', ({value})::DOUBLE)::DOUBLE"


def amount_per_unit(amount: str, count: str) -> str:
    """Return ``amount / count`` as a double rounded to a whole number, or 0 if ``count`` is not positive."""
    return f"if({count} > 0, round_even(({amount})::DOUBLE / {count}, 0), 0)"


def format_thousands(value: str) -> str:
    """Format a value as a rounded integer with comma thousands separators."""
    return f"format('{{:,}}', round_even(({value})::DOUBLE, 0)::BIGINT)"


def shortened(text: str, max_length: int) -> str:
    """Truncate text longer than ``max_length`` and append an ellipsis."""
    return f"if(length({text}) > {max_length}, left({text}, {max_length}) || '...', {text})"


def band(roas: str) -> str:
    """Classify return on ad spend (ROAS) into a rating band."""
    return f"CASE WHEN {roas} >= 3 THEN '양호' WHEN {roas} >= 1.5 THEN '주의' ELSE '위험' END"


def parse_json_object(text: str) -> str:
    """Parse text as a single JSON object, or return null if it is not one."""
    return f"if(json_type(try_cast({text} AS JSON)) = 'OBJECT', try_cast({text} AS JSON), NULL)"


def options(pairs: str, within: str = ":", pair_separator: str = ", ") -> str:
    """Join key-value pairs into a string, using ``within`` to separate each key from its value."""
    formatted_pairs = (
        f"[coalesce(o.key, '') || '{within}' || coalesce(o.value, '') FOR o IN {pairs}]"
    )
    return f"coalesce(array_to_string({formatted_pairs}, '{pair_separator}'), '')"


def select_ad_metrics(record: str) -> str:
    """Build a SELECT list of typed metrics from an ad record."""

    def sum_actions(field: str, condition: str) -> str:
        values = f"[{number('a.value')} FOR a IN {record}.{field} IF {condition}]"
        return f"coalesce(list_sum({values}), 0)::DOUBLE"

    is_purchase = "contains(a.action_type, 'purchase')"
    is_add_to_cart = "contains(a.action_type, 'add_to_cart')"
    is_checkout = f"contains(a.action_type, 'initiate_checkout') AND NOT {is_purchase} AND NOT {is_add_to_cart}"
    return f"""{number(f"{record}.spend")} AS spend,
        trunc({number(f"{record}.impressions")})::BIGINT AS impressions,
        trunc({number(f"{record}.clicks")})::BIGINT AS clicks,
        {number(f"{record}.ctr")} AS ctr,
        {sum_actions("actions", is_purchase)} AS purchases,
        {sum_actions("actions", f"{is_add_to_cart} AND NOT {is_purchase}")} AS add_to_cart,
        {sum_actions("actions", is_checkout)} AS checkouts,
        {sum_actions("action_values", is_purchase)} AS purchase_value"""


def build_customer_ctes(orders_table: str) -> str:
    """Build the ``purchases`` and ``customers`` CTEs from a table with the ``shop_orders`` schema."""
    contact_template = "coalesce(first({0} ORDER BY seq) FILTER ({0} <> ''), '') AS {0}"
    return f"""
paid AS (
    SELECT seq, order_no, payment.payment_amount AS amount, {shop_date("order_time")} AS order_date,
        coalesce({trim("orderer.name")}, '') AS name, coalesce({trim("orderer.call")}, '') AS phone,
        coalesce({trim("orderer.email")}, '') AS email, coalesce({trim("orderer.member_code")}, '') AS member_code
    FROM {orders_table} WHERE payment.payment_time <> 0 AND payment.payment_amount > 0
), purchases AS (
    SELECT *, coalesce(nullif(phone, ''), nullif(email, ''), member_code) AS cust_key
    FROM paid WHERE phone || email || member_code <> ''
), customers AS (
    SELECT cust_key, {", ".join(map(contact_template.format, ("name", "phone", "email", "member_code")))},
        sum(amount)::BIGINT AS total_amount, count(*) AS order_count,
        min(order_date) AS first_order, max(order_date) AS last_order,
        {AMOUNT_TIER.format("sum(amount)")} AS amount_tier,
        CASE WHEN count(*) <= 3 THEN count(*) || '회' WHEN count(*) <= 5 THEN '4-5회' ELSE '6회이상' END AS count_tier
    FROM purchases GROUP BY cust_key
)"""


CUSTOMERS = build_customer_ctes("shop_orders")

OMS_ROWS = """
oms_rows AS (
    SELECT *, coalesce(flatten([s.order_section_item_list FOR s IN order_section_list]), []) AS items FROM oms_orders
)"""

RUNS = f"""
run_figures AS (
    SELECT run_id, report_date, started_at, coalesce(len(ad_account), 0) > 0 AS has_ads, {select_ad_metrics("account")}
    FROM (SELECT *, ad_account[1] AS account FROM daily_runs)
), runs AS (
    SELECT *, if(spend = 0, 0, {round_two_decimals("purchase_value / spend")}) AS ad_roas,
        purchases AS ad_purchases, {amount_per_unit("spend", "purchases")} AS ad_cpa
    FROM run_figures
), days AS (SELECT * FROM runs QUALIFY run_id = max(run_id) OVER (PARTITION BY report_date))"""

DAY_ORDERS = f"""
day_orders AS (
    SELECT {shop_date("order_time")} AS report_date, payment.payment_amount AS amount, fetched_at
    FROM shop_orders WHERE payment.payment_amount > 0 AND order_time > 0
)"""


def with_shop_metrics(runs_table: str, condition: str = "true") -> str:
    """Add shop metrics to each run, aggregated from its report date's orders (alias ``o``) matching ``condition``."""
    return f"""
    SELECT *, {amount_per_unit("shop_revenue", "shop_order_count")} AS shop_aov,
        if(spend > 0, {round_two_decimals("shop_revenue / spend")}, 0) AS shop_roas
    FROM (
        SELECT r.*, count(o.amount) AS shop_order_count, coalesce(sum(o.amount), 0)::BIGINT AS shop_revenue
        FROM {runs_table} r LEFT JOIN day_orders o ON o.report_date = r.report_date AND {condition} GROUP BY ALL
    )"""


STATS = f"""{RUNS}, {DAY_ORDERS},
stats AS ({with_shop_metrics("days")}),
run_stats AS ({with_shop_metrics("runs", "o.fetched_at <= r.started_at")})"""

NULLABLE_SHOP_METRICS = """nullif(shop_order_count, 0) AS shop_order_count, nullif(shop_revenue, 0) AS shop_revenue,
    if(stats.shop_order_count > 0, shop_aov, NULL) AS shop_aov"""

CAMPAIGNS = f"""
campaign_figures AS (
    SELECT c.seq, d.report_date, coalesce(c.campaign_name, '') AS campaign_name, {select_ad_metrics("c")}
    FROM ad_campaign_rows c JOIN (SELECT run_id, report_date FROM days) d USING (run_id)
), campaigns AS (
    SELECT *, {round_two_decimals("purchase_value / spend")} AS roas, {amount_per_unit("spend", "purchases")} AS cpa
    FROM campaign_figures WHERE spend > 0
)"""


def _parse_struct_array(name: str, /, **field_types: str) -> str:
    fields = ", ".join(f"{field} := e.{field}" for field in field_types)
    entries = f"from_json(document -> '{name}', '{json.dumps([field_types])}')"
    return f"coalesce([struct_pack({fields}) FOR e IN {entries}], []) AS {name}"


REPLIES = rf"""
reply_texts AS (
    SELECT *,
        {trim("if(contains(reply, '```'), regexp_replace(split_part(reply, '```', 2), '^json', ''), reply)")} AS text
    FROM model_replies
), reply_cuts AS (
    SELECT *, left(text, length(text) - nullif(strpos(reverse(text), '}}' || chr(10)), 0) + 1) AS cut FROM reply_texts
), reply_repairs AS (
    SELECT *, cut || repeat(']', len(string_split(cut, '[')) - len(string_split(cut, ']')))
        || repeat('}}', len(string_split(cut, '{{')) - len(string_split(cut, '}}'))) AS mended
    FROM reply_cuts
), recovered AS (
    SELECT reply_id, report_date, kind, coalesce(brand, '') AS brand,
        CASE WHEN {parse_json_object("text")} IS NOT NULL THEN 'ok'
            WHEN kind = 'briefing' AND {parse_json_object("mended")} IS NOT NULL THEN 'repaired' ELSE 'failed' END AS status,
        CASE status WHEN 'ok' THEN text WHEN 'repaired' THEN mended END AS document
    FROM reply_repairs
), briefings AS (
    SELECT report_date, reply_id, coalesce(document ->> 'overall_assessment', '') AS overall_assessment,
        {_parse_struct_array("weekly_trends", rank="INT", title="TEXT", description="TEXT")},
        {_parse_struct_array("action_items", priority="INT", action="TEXT", reason="TEXT")},
        coalesce(from_json(document -> 'optimization_suggestions', '["TEXT"]'), []) AS optimization_suggestions
    FROM recovered WHERE kind = 'briefing' QUALIFY reply_id = max(reply_id) OVER (PARTITION BY report_date)
), competitor_analyses AS (
    SELECT report_date, brand, reply_id,
        if(status = 'failed', '분석 데이터 부족', coalesce(document ->> 'highlight', '')) AS highlight,
        if(status = 'failed', '분석 실패', coalesce(document ->> 'strength', '')) AS strength,
        coalesce(document ->> 'gap', '') AS gap, coalesce(document ->> 'immediate_action', '') AS immediate_action,
        {_parse_struct_array("benchmark_products", name="TEXT", reason="TEXT")}
    FROM recovered WHERE kind = 'competitor' AND (status = 'failed' OR len(json_keys(document)) > 0)
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY report_date, brand)
)"""

SEASON = """CASE WHEN month(order_date) IN (3, 4, 5) THEN 'spring' WHEN month(order_date) IN (6, 7, 8) THEN 'summer'
    WHEN month(order_date) IN (9, 10, 11) THEN 'fall' WHEN order_date IS NOT NULL THEN 'winter' END"""

CURRENT_ORDERS = f"""{OMS_ROWS},
current_orders AS (
    SELECT *, left(coalesce(order_date, ''), 10) AS day,
        replace(left(coalesce(order_date, ''), 16), 'T', ' ') AS ordered_at,
        coalesce(section_status_cd, '') AS status, coalesce(sale_channel_name, '') AS channel,
        coalesce(orderer_name, '') AS orderer, order_delivery_list[1] AS delivery,
        coalesce(payment_price, 0) AS paid, coalesce(payment_info.total_price, 0) AS goods,
        coalesce(payment_info.total_delivery_price, 0) AS delivery_fee,
        coalesce(payment_info.total_discount_price, 0) AS discount,
        coalesce([m FOR m IN [
            [d.easy.body_data.payment_method FOR d IN p.data IF d.easy.body_data.payment_method <> ''][1]
            FOR p IN payment_info.payment_list
        ] IF m IS NOT NULL][-1], '') AS pay_method
    FROM oms_rows QUALIFY seq = max(seq) OVER (PARTITION BY order_no)
), lines AS (
    SELECT *, coalesce(item.prod_name, '') AS product, {options("item.option_info")} AS option_name,
        coalesce(item.qty, 1) AS qty, coalesce(item.item_price, 0) AS price
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INT AS line_no FROM current_orders)
), waiting AS (
    SELECT *, if(product = '', '기타', left({trim("split_part(product, '[', 1)")}, 20)) AS family
    FROM lines WHERE status = 'OSS02'
)"""

PRODUCT_CODE_FROM_NAME = r"regexp_extract(product, '\[([A-Z][A-Z][\pL\pN_]*)\]', 1)"
STORED_FIELDS = f"""order_no, order_date, year(order_date)::INT AS year, month(order_date)::INT AS month,
    strftime(order_date, '%Y-%m') AS yearmonth, product, {PRODUCT_CODE_FROM_NAME} AS product_code,
    option_name, qty, price, status"""


def _cell_by_layout(current_index: int, legacy_index: int) -> str:
    return f"cells[if(legacy, {legacy_index + 1}, {current_index + 1})]"


def _parse_integer(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT)"


EXPORT_LINES = rf"""
files AS (
    SELECT file_id, min(row_no) AS header_row, arg_min(len(cells), row_no) >= 55 AS legacy
    FROM export_rows GROUP BY file_id
), texts AS (
    SELECT *, regexp_replace(left({_cell_by_layout(36, 14)}, 10), '^(\d+)(?:/(\d+)/|\.(\d+)\.)', '\1-\2\3-') AS day
    FROM export_rows JOIN files USING (file_id) WHERE row_no > header_row
), typed AS (
    SELECT file_id, row_no, {_cell_by_layout(1, 0)} AS order_no, {parse_date("day")} AS order_date,
        {trim(_cell_by_layout(17, 19))} AS product, coalesce({_cell_by_layout(18, 20)}, '') AS option_name,
        coalesce({_parse_integer(_cell_by_layout(16, 22))}, 1) AS qty, coalesce({_parse_integer(_cell_by_layout(19, 21))}, 0) AS price,
        coalesce({_cell_by_layout(2, 13)}, '') AS status
    FROM texts
), judged AS (
    SELECT *, order_date IS NOT NULL AND product IS NOT NULL AS valid,
        valid AND row_number() OVER copies = 1 AS kept
    FROM typed WINDOW copies AS (PARTITION BY valid, order_no, product, option_name ORDER BY file_id, row_no)
), lines AS (SELECT * FROM judged WHERE kept)"""

REFRESHED_SALES = f"""{OMS_ROWS},
extracted AS (
    SELECT order_no, {parse_date("left(order_date, 10)")} AS order_date, coalesce(item.prod_name, '') AS product,
        {options("item.option_info")} AS option_name, coalesce(item.qty, 1) AS qty,
        coalesce(item.item_price, 0) AS price, coalesce(section_status_cd, '') AS status, extract_id
    FROM (SELECT *, unnest(items) AS item FROM oms_rows)
), refreshed AS (
    SELECT * FROM (SELECT *, NULL AS extract_id FROM stored_sales UNION ALL BY NAME SELECT * FROM extracted) line
    WHERE coalesce(status, '') = '' OR NOT EXISTS (
        SELECT 1 FROM (SELECT DISTINCT order_date, extract_id FROM extracted) later
        WHERE later.order_date = line.order_date AND (line.extract_id IS NULL OR later.extract_id > line.extract_id)
    )
)"""

WEEKS = """
weeks AS (
    SELECT d.report_date, ad.report_date AS ad_date, week_start, ad.spend, ad.purchases, ad.ad_roas AS roas
    FROM (
        SELECT report_date,
            if(isodow(report_date) = 7, report_date, date_trunc('week', report_date)::DATE) AS week_start
        FROM days
    ) d JOIN days ad ON ad.has_ads AND ad.report_date BETWEEN week_start AND d.report_date
)"""

PRODUCTS = """
listings AS (
    SELECT DISTINCT report_date, brand, sort_code, goods FROM competitor_listings JOIN days USING (run_id)
), products AS (
    SELECT report_date, brand, if(sort_code = 'POPULAR', 'best_seller', 'new_product') AS product_type, rank,
        coalesce(item.goods_name, '') AS name, coalesce(nullif(item.normal_price, 0), item.price, 0) AS price,
        coalesce(item.sale_rate, 0) AS sale_rate, coalesce(item.review_count, 0) AS review_count,
        coalesce(item.review_score, 0) AS review_score
    FROM (SELECT *, unnest(goods) AS item, generate_subscripts(goods, 1)::INT AS rank FROM listings)
    WHERE rank <= CASE sort_code WHEN 'POPULAR' THEN 5 WHEN 'NEWEST' THEN 3 END
)"""

RECORDS = f"""
parsed AS (
    SELECT *, {parse_json_object("body")} AS doc FROM api_pages
), responses AS (
    SELECT *, if(feed = 'ads', doc -> '$.data', doc -> '$.data.list') AS list, (doc -> '$.code')::TEXT AS code,
        coalesce(json_type(list) = 'ARRAY' AND (feed <> 'shop' OR code = '200'), false) AS usable
    FROM parsed
), winners AS (
    SELECT *, list::JSON[] AS entries FROM responses WHERE usable
    QUALIFY page_id = max(page_id) OVER (PARTITION BY feed, crawl_id, page_no)
), records AS (
    SELECT feed, crawl_id, page_no, generate_subscripts(entries, 1)::INT AS position, unnest(entries) AS record
    FROM winners
)"""

LANDED_ORDERS = """
landed_orders AS (
    SELECT crawl_id, page_no, position, [crawl_id, page_no, position] AS seq,
        record ->> 'order_no' AS order_no, try_cast(record ->> 'order_time' AS BIGINT) AS order_time,
        from_json(record -> 'payment', '{"payment_time": "BIGINT", "payment_amount": "BIGINT"}') AS payment,
        from_json(record -> 'orderer',
            '{"name": "TEXT", "call": "TEXT", "email": "TEXT", "member_code": "TEXT"}') AS orderer
    FROM records WHERE feed = 'shop'
)"""

AD_RECORD = """{"date_start": "TEXT", "campaign_name": "TEXT", "spend": "TEXT", "impressions": "TEXT", "clicks": "TEXT",
    "ctr": "TEXT", "actions": [{"action_type": "TEXT", "value": "TEXT"}],
    "action_values": [{"action_type": "TEXT", "value": "TEXT"}]}"""

INSIGHTS = f"""
insights AS (
    SELECT crawl_id, page_no, position, {parse_date("ad.date_start")} AS ad_date, ad.campaign_name, {select_ad_metrics("ad")}
    FROM (SELECT *, from_json(record, '{AD_RECORD}') AS ad FROM records WHERE feed = 'ads')
)"""

CRAWLS = """
classified AS (
    SELECT *, if(feed = 'shop', 0, 1) AS first_page,
        CASE WHEN doc IS NULL THEN 'malformed' WHEN code = '-7' THEN 'limited'
            WHEN usable THEN 'good' ELSE 'error' END AS class,
        if(feed = 'shop', doc ->> '$.data.pagenation.total_page', doc ->> '$.data.pagenation.totalPage') AS total
    FROM responses WHERE feed IN ('shop', 'oms')
), counted AS (
    SELECT feed, crawl_id, first_page,
        count(*) FILTER (class = 'good') AS good, count(*) FILTER (class = 'limited') AS rate_limited,
        count(*) FILTER (class = 'error') AS errors, count(*) FILTER (class = 'malformed') AS malformed,
        arg_min(coalesce(try_cast(total AS BIGINT), 1), page_id) FILTER (class = 'good') AS expected_pages,
        list(page_no) FILTER (class = 'good') AS fetched
    FROM classified GROUP BY ALL
), crawls AS (
    SELECT * EXCLUDE (first_page, fetched, missing), len(missing) AS missing_pages,
        if(good = 0, first_page, missing[1]) AS resume_page, coalesce(len(missing) = 0, false) AS complete
    FROM (
        SELECT *,
            [n FOR n IN range(first_page, first_page + expected_pages) IF NOT list_contains(fetched, n)] AS missing
        FROM counted
    )
)"""

LANDED_LINES = f"""
nested AS (
    SELECT *, coalesce(record ->> 'orderNo', '') AS order_no,
        json_extract(record, '$.orderSectionList[*].orderSectionItemList[*]') AS items,
        row_number() OVER (PARTITION BY order_no ORDER BY crawl_id DESC, page_no DESC, position DESC) = 1 AS is_current
    FROM records WHERE feed = 'oms'
), lines AS (
    SELECT *, left(coalesce(record ->> 'orderDate', ''), 10) AS order_date,
        coalesce(record ->> 'sectionStatusCd', '') AS status, coalesce(record ->> 'saleChannelName', '') AS channel,
        coalesce(item ->> 'prodName', '') AS product,
        {options("""from_json(item -> 'optionInfo', '[{"key": "TEXT", "value": "TEXT"}]')""")} AS option_name,
        coalesce(try_cast(item ->> 'qty' AS BIGINT), 1) AS qty,
        coalesce(try_cast(item ->> 'itemPrice' AS BIGINT), 0) AS price
    FROM (SELECT *, generate_subscripts(items, 1)::INT AS line_no, unnest(items) AS item FROM nested)
)"""

MESSAGES = f"""
requests AS (
    SELECT message_id, received_at, doc -> '$.userRequest.utterance' AS said, doc -> '$.userRequest.user.id' AS sender
    FROM (SELECT *, {parse_json_object("payload")} AS doc FROM (SELECT DISTINCT * FROM chat_messages))
), messages AS (
    SELECT message_id, received_at, {shop_date("(epoch_us(received_at) // 1000000)")} AS message_date,
        if(json_type(sender) = 'VARCHAR', sender ->> '$', 'unknown') AS user_id,
        if(json_type(said) = 'VARCHAR', said ->> '$', '') AS text, {trim("text")} AS utterance
    FROM requests
), periods AS (
    SELECT message_id, nullif(regexp_extract(text, '20[0-9][0-9]'), '')::INT AS year,
        CASE WHEN contains(text, '봄') THEN 'spring' WHEN contains(text, '여름') THEN 'summer'
            WHEN contains(text, '가을') THEN 'fall' WHEN contains(text, '겨울') THEN 'winter'
            ELSE [s FOR s IN ['spring', 'summer', 'fall', 'winter'] IF contains(text, s)][1] END AS season,
        concat_ws(' ', year || '년', MAP(['spring', 'summer', 'fall', 'winter'], ['봄', '여름', '가을', '겨울'])[season])
            AS period_label
    FROM messages
)"""

ROUTED_MESSAGES = f"""{MESSAGES},
allowed AS (
    SELECT {trim("user_id")} AS id FROM allowed_users WHERE id <> ''
), routed AS (
    SELECT *,
        CASE WHEN NOT EXISTS (FROM allowed) THEN 'setup' WHEN user_id NOT IN (FROM allowed) THEN 'blocked'
            WHEN utterance = '' THEN 'empty' ELSE 'answer' END AS route,
        CASE WHEN regexp_matches(utterance, '재고|입고|출고|상품코드|창고') THEN 'stock'
            WHEN regexp_matches(utterance, '배송 ?대기|발송 ?대기|아직 안 보낸|안보낸|미발송') THEN 'delivery'
            WHEN regexp_matches(utterance, '베스트셀러|TOP 상품|탑 상품|시즌 인기|시즌별|연도별|잘 ?팔리는|인기 ?아이템'
                || '|인기 ?상품|많이 ?팔린|판매 ?순위|어떤 ?상품|뭐가 ?잘') THEN 'products'
            WHEN regexp_matches(utterance, '매출|주문|판매|결제|객단가|AOV|aov|몇건') THEN 'shop'
            WHEN regexp_matches(utterance, '광고|ROAS|roas|로아스|CPA|cpa|캠페인|클릭|노출|CTR|ctr|전환') THEN 'ads'
            WHEN regexp_matches(utterance, '경쟁|벤치마킹|트렌드') THEN 'competitor'
            WHEN regexp_matches(utterance, '브리핑|요약|전체|리포트|보고|현황') THEN 'briefing'
            ELSE 'free_form' END AS intent
    FROM messages
)"""
