"""Edge-case tests for row-level column functions."""

import json
import random

import pytest
from pyspark.sql.functions import array, col, lit

from storetally import ads, analyses, chat, columns, customers, orders, products, sales
from tests.records import day

ACTIONS_SCHEMA = "array<struct<action_type: string, value: string>>"


@pytest.fixture
def check(rows):
    """Return a helper that applies a column function to each input and asserts the expected outputs."""

    def assert_outputs(column_fn, input_type, cases):
        pairs = list(cases.items() if isinstance(cases, dict) else cases)
        results = (
            rows(f"x: {input_type}", *((value,) for value, _ in pairs))
            .select(column_fn(col("x")))
            .collect()
        )
        assert [
            (value, result) for (value, _), (result,) in zip(pairs, results)
        ] == pairs

    return assert_outputs


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    wide_space = "\N{IDEOGRAPHIC SPACE}"
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    check(
        columns.strip,
        "string",
        {
            f"\t\xa0김 가{wide_space}\n": "김 가",
            f" {wide_space}": "",
            zero_width_space: zero_width_space,
            None: None,
        },
    )


def test_truncate_counts_code_points(check):
    check(
        lambda x: columns.truncate_text(x, 3),
        "string",
        {"가🔥다": "가🔥다", "가🔥다라": "가🔥다...", None: None},
    )
    check(
        lambda x: columns.truncate_text(x, 5, keep=2),
        "string",
        {"abcde": "abcde", "abcdef": "ab..."},
    )


def test_escape_html(check):
    check(
        columns.escape_html,
        "string",
        {'<a b="&">': "&lt;a b=&quot;&amp;&quot;&gt;", None: ""},
    )


def test_decimal_or_zero_parses_only_plain_decimals(check):
    invalid_inputs = [
        "1e3",
        "1,000",
        " 2",
        "2\n",
        ".5",
        "NaN",
        "Infinity",
        "1d",
        "n/a",
        "١٢",
        "",
        None,
    ]
    check(
        columns.decimal_or_zero,
        "string",
        {"-12.5": -12.5, "+007": 7.0, **dict.fromkeys(invalid_inputs, 0.0)},
    )


def test_whole_part_truncates_without_precision_loss(check):
    invalid_inputs = ["1,000", "2개", "\t2", "9" * 30, "", None]
    valid_cases = {
        "2.7": 2,
        " -2.7 ": -2,
        "-0.5": 0,
        "+3": 3,
        "9007199254740993": 9007199254740993,
    }
    check(
        columns.whole_part, "string", {**valid_cases, **dict.fromkeys(invalid_inputs)}
    )


def test_rounding_matches_python(check):
    values = [
        numerator / denominator
        for numerator in range(-300, 1200)
        for denominator in (8, 40, 200, 1000)
    ]
    check(
        lambda x: columns.round_exact(x, 2),
        "double",
        [(value, round(value, 2)) for value in values],
    )
    check(columns.round_whole, "double", [(value, round(value)) for value in values])


def test_number_formatting(check):
    check(
        columns.grouped,
        "double",
        {1234.5: "1,234", 1235.5: "1,236", -0.3: "0", -1000.0: "-1,000"},
    )
    check(columns.ungrouped, "double", {1234.5: "1234", 0.5: "0"})
    check(
        columns.shortest_decimal,
        "double",
        {3.0: "3.0", 2.67: "2.67", 0.0: "0.0", 12345678.9: "12345678.9"},
    )


def test_epoch_to_local_date_rolls_over_at_local_midnight(check):
    cases = {
        1704034799: day("2023-12-31"),
        1704034800: day("2024-01-01"),
        0: None,
        -5: None,
        2**62: None,
        None: None,
    }
    check(columns.epoch_to_local_date, "bigint", cases)
    dst_cases = {1719784799: day("2024-06-30"), 1719784800: day("2024-07-01")}
    check(
        lambda x: columns.epoch_to_local_date(x, "Europe/Berlin"), "bigint", dst_cases
    )


def test_date_parsers_reject_invalid_or_incomplete_dates(check):
    invalid_cases = dict.fromkeys(
        [
            "2025-02-30",
            "0000-01-01",
            "2024-2-3",
            "2024/02-29",
            "20240229",
            " 2024-02-29",
            "",
            None,
        ]
    )
    leap_day = day("2024-02-29")
    check(
        columns.leading_date,
        "string",
        {"2024-02-29T23:59:59Z": leap_day, "2024/02/29": None, **invalid_cases},
    )
    check(
        columns.spreadsheet_date,
        "string",
        {"2024/02/29 10:00": leap_day, "2024.02.29": leap_day, **invalid_cases},
    )
    check(
        columns.exact_date,
        "string",
        {"2024-02-29": leap_day, "2024-02-29 ": None, **invalid_cases},
    )
    check(
        columns.iso_minute,
        "string",
        {"2025-02-30T23:59:59Z": "2025-02-30 23:59", None: ""},
    )


def test_sunday_is_its_own_report_week(check):
    monday = day("2024-01-08")
    saturday = day("2024-01-13")
    sunday = day("2024-01-14")
    check(
        columns.report_week_start,
        "date",
        {monday: monday, saturday: monday, sunday: sunday},
    )


def test_staleness(check):
    check(columns.is_stale, "int", {1: False, 2: True, None: False})


def test_tier_boundaries(check):
    amount_cases = {
        99_999: "10만원미만",
        100_000: "10-20만원",
        399_999: "30-40만원",
        400_000: "40만원이상",
    }
    check(customers.amount_tier, "bigint", amount_cases)
    check(
        customers.count_tier,
        "bigint",
        {1: "1회", 3: "3회", 4: "4-5회", 5: "4-5회", 6: "6회이상"},
    )
    with pytest.raises(ValueError):
        customers.Tiers(("low", "high"), (5, 1))


def test_phone_formatting(check):
    cases = {
        "00900000001": "009-0000-0001",
        "00 9000 0001": "009-000-0001",
        "12-34": "1234",
        "없음": "",
        "": "-",
    }
    check(customers.format_phone, "string", cases)


def test_product_code(check):
    valid_cases = {
        "Tee [AB12한글]": "AB12한글",
        "[NEW] Tee [AB12]": "NEW",
        "[a] [AB_1]": "AB_1",
    }
    check(
        sales.product_code,
        "string",
        {**valid_cases, **dict.fromkeys(["[A1]", "[ab12]", "[AB12-B]", ""], "")},
    )


def test_product_family(check):
    cases = {
        " Tee [AB12]": "Tee",
        "[AB12] Tee": "",
        "x" * 19 + " yz": "x" * 19 + " ",
        "": "기타",
        None: "기타",
    }
    check(orders.product_family, "string", cases)


def test_season_is_null_for_null_date(check):
    check(
        products.season_of,
        "date",
        {day("2024-01-31"): "winter", day("2024-11-30"): "fall", None: None},
    )


@pytest.mark.parametrize(
    "keyword, cases",
    [
        ("bouclé", {"A BOUCLÉ B": True, "boucle": False}),
        ("린넨%셔츠", {"린넨\n롱 셔츠": True, "셔츠 린넨": False}),
        ("a_c (1)", {"A🔥C (1)": True, "ac (1)": False, "abc 1": False}),
        ("가\\", {"가\\나": True, "가나": False}),
        ("린넨%tee", {"린넨 TEE": True, "면 TEE": False}),
        ("_", {"": False, "가": True}),
        ("", {"": True, "x": True}),
    ],
)
def test_keyword_matching(check, keyword, cases):
    check(lambda x: products.matches_keyword(x, keyword), "string", cases)


def test_each_action_counts_toward_first_matching_funnel_step(check):
    values = {
        "purchase": "2",
        "omni_purchase": "2.5",
        "add_to_cart_purchase": "1",
        "add_to_cart": "5",
        "initiate_checkout": "n/a",
        "omni_initiated_checkout": "7",
        "Purchase": "9",
        None: "9",
    }
    actions = [
        None,
        *({"action_type": name, "value": value} for name, value in values.items()),
    ]
    check(
        lambda x: array(*ads.funnel_count_columns(x).values()),
        ACTIONS_SCHEMA,
        [(actions, [5.5, 5, 0]), (None, [0, 0, 0])],
    )


def test_roas_cpa_and_roas_bands(check):
    check(
        lambda spend: ads.ad_roas(lit(107.0), spend),
        "double",
        {40.0: 2.67, 0.0: 0.0, -100.0: -1.07},
    )
    check(
        lambda spend: ads.shop_roas(lit(107), spend),
        "double",
        {40.0: 2.67, 0.0: 0.0, -100.0: 0.0},
    )
    check(
        lambda purchases: ads.ad_cpa(lit(5.0), purchases),
        "double",
        {2.0: 2.0, 0.0: 0.0, -1.0: 0.0},
    )
    band_cases = {2996.0: "양호", 2990.0: "주의", 1500.0: "주의", 1490.0: "위험"}
    check(
        lambda value: ads.roas_band(ads.ad_roas(value, lit(1000.0))),
        "double",
        band_cases,
    )


def test_payment_method_uses_last_payment_with_a_method(check):
    def make_payments(*entries):
        return [
            {
                "data": [
                    {"easy": {"body_data": {"payment_method": method}}}
                    for method in methods
                ]
            }
            for methods in entries
        ]

    cases = [
        (make_payments("AB", ["", None, "C", "D"], ""), "C"),
        ([None, {"data": None}], ""),
        (None, ""),
    ]
    schema = "array<struct<data: array<struct<easy: struct<body_data: struct<payment_method: string>>>>>>"
    check(orders.payment_method, schema, cases)


def test_status_labels(check):
    check(
        orders.status_label,
        "string",
        {"OSS03": "배송중", "SHIPPED": "배송중", "oss03": "oss03", None: ""},
    )


def test_classify_intent_applies_rules_in_priority_order(check):
    cases = {
        "광고 ROAS": "ads",
        "광고 매출": "shop",
        "출고대기": "stock",
        "판매순위": "products",
        "Roas": "free_form",
    }
    check(chat.classify_intent, "string", cases)
    custom_rules = {"price": ["a.b"], "none": []}
    check(
        lambda x: chat.classify_intent(x, custom_rules),
        "string",
        {"a.b": "price", "axb": "free_form"},
    )


def test_extracts_year_and_season_from_question(check):
    cases = {
        "2024년 spring": "2024년 봄",
        "겨울과 봄": "봄",
        "summer 가을": "가을",
        "120000원": "2000년",
        "Fall 1999": "",
    }
    check(
        lambda x: chat.period_label(chat.extract_year(x), chat.extract_season(x)),
        "string",
        cases,
    )


def is_json_object(candidate: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(candidate, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_json_validation_matches_python(check):
    # Synthetic documents, fuzzed with single-character mutations.
    valid_json = '{"n": 12, "list": [{"a": 1.5e3, "s": "x\\n\\u00e9"}, null, {"a": "text"}], "other": {"b": [true]}}'
    rng = random.Random(0)
    candidates = [
        "{}",
        " {} ",
        "{}x",
        "{}]}",
        "{},{}",
        '{},{"_end":0}]}',
        "[{}]",
        "null",
        "",
        "{'a':1}",
        '{"n":NaN}',
    ]
    candidates += [
        '{"n":1,"n":2}',
        '{"n":01}',
        '{"n":1,}',
        '{"list":7}',
        '{"n":1e999}',
        '{"n":' + "9" * 40 + "}",
        valid_json,
    ]
    candidates += ['{"_end": [], "_rejected": "x"}']
    for _ in range(3_000):
        position = rng.randrange(len(valid_json))
        candidates.append(
            valid_json[:position]
            + rng.choice([*'{}[]",:\\\n 1x', ""])
            + valid_json[position + rng.randint(0, 1) :]
        )

    cases = [(candidate, is_json_object(candidate)) for candidate in candidates] + [
        (None, False)
    ]
    check(columns.is_object, "string", cases)
    schema = "n: bigint, list: array<struct<a: double, s: string>>"
    check(lambda x: columns.parse_object(x, schema).isNotNull(), "string", cases)


def test_json_type_mismatch_does_not_affect_other_fields(check):
    check(
        lambda x: columns.parse_object(x, "a: int, b: int")["b"],
        "string",
        {'{"a": {"x": []}, "b": 2}': 2},
    )


def test_json_list_encoding_and_decoding(check):
    check(
        columns.encode_list,
        "array<string>",
        [(["한글", None], '["한글",null]'), (None, "[]")],
    )
    cases = {'[{"a": 1}]': [(1,)], '{"a": 1}': [], '[{"a"': [], "": [], None: []}
    check(lambda x: columns.decode_list(x, "struct<a: int>"), "string", cases)


def test_code_fence_stripping_and_json_repair(check):
    # Synthetic model replies.
    fence_cases = {
        "Sure!\n```json\n{}\n``` or ```[]```": "{}",
        "```JSON {}": "JSON {}",
        "json {} ": "json {}",
        None: "",
    }
    check(analyses.unfence, "string", fence_cases)
    check(
        analyses.repair_json,
        "string",
        {"{\n}\nbye": "{\n}", '{"a": [{\n}, {"b': '{"a": [{\n}]}', '{"a": 1': None},
    )
