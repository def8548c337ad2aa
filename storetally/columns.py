"""Shared column expressions for strings, arrays, numbers, dates and JSON, all evaluated inside the JVM."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, tzinfo
from functools import reduce
from operator import or_
from string import Formatter
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    format_number,
    format_string,
    from_json,
    from_utc_timestamp,
    get,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    month,
    named_struct,
    nullif,
    regexp_replace,
    replace,
    rint,
    size,
    sort_array,
    substring_index,
    timestamp_seconds,
    to_json,
    transform,
    trim,
    try_element_at,
    unix_seconds,
    weekday,
    when,
    xxhash64,
    year,
)

# --- String cleaning, matching and formatting -------------------------------------------------------------------------

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_blank(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def ascii_digits(text: Column | str) -> Column:
    """Remove all characters except the ASCII digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def truncate_text(
    text: Column, limit: int, keep: int | None = None, suffix: str = "..."
) -> Column:
    """Truncate text longer than ``limit`` code points to length ``keep`` (default ``limit``) and append ``suffix``."""
    truncated = concat(
        F.substring(text, 1, limit if keep is None else keep), lit(suffix)
    )
    return when(length(text) > limit, truncated).otherwise(text)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def translate_code(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, returning null for unknown codes."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code
    )


def render(template: str, **values: Column) -> Column:
    """Fill a template's ``{name}`` placeholders from ``values``, falling back to the column of that name.

    Any null value makes the whole result null, so ``concat_ws`` skips parts with missing data.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append((values[name] if name in values else col(name)).cast("string"))
    return concat(*parts)


def escape_html(text: Column | str) -> Column:
    """Escape text for use as HTML element content; null becomes ``''``."""
    escaped = null_to_blank(text)
    for character, entity in HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


# --- Arrays -----------------------------------------------------------------------------------------------------------


def null_to_empty_array(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def format_and_join(
    items: Column | str, formatter: Callable[[Column], Column], separator: str
) -> Column:
    """Format each element and join the results with ``separator``; a null array returns ``''``."""
    return concat_ws(separator, transform(items, formatter))


def collect_in_order(value: Column | str, sort_key: Column | str) -> Column:
    """Collect a group's non-null values into an array in ascending ``sort_key`` order."""
    entry = named_struct(lit("position"), sort_key, lit("value"), value)
    return sort_array(collect_list(when(isnotnull(value), entry)))["value"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


# --- Numbers. None of these raises on bad input, even in ANSI mode ----------------------------------------------------

PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def decimal_or_zero(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double; return 0 for null, ``1e3``, ``1,000`` and other text."""
    return when(text.rlike(rf"\A{PLAIN_DECIMAL}\z"), text.cast("double")).otherwise(0.0)


def whole_part(text: Column) -> Column:
    """Parse the integer part of a plain decimal, allowing surrounding spaces; return null for other text."""
    digits = substring_index(trim(text), ".", 1)
    return when(text.rlike(rf"\A *{PLAIN_DECIMAL} *\z"), digits.try_cast("bigint"))


def truncate(number: Column) -> Column:
    """Truncate a double toward zero, returning 0 if it does not fit in a bigint."""
    return null_to_zero(number.try_cast("bigint"))


def _format_number(number: Column | str, pattern: str) -> Column:
    return call_function("format_number", number, lit(pattern))


def fixed_decimals(number: Column | str, scale: int) -> Column:
    """Format a double with exactly ``scale`` decimal places, rounding its exact value half to even."""
    return _format_number(number, "0." + "0" * scale)


def round_exact(number: Column, scale: int) -> Column:
    """Round a double's exact binary value to ``scale`` decimal places, half to even.

    ``bround`` rounds the shortest decimal representation instead: 107/40 is just below 2.675, yet it returns 2.68.
    Adding 0.0 normalises negative zero.
    """
    return fixed_decimals(number, scale).try_cast("double") + 0.0


def round_whole(number: Column | str) -> Column:
    """Round to the nearest integer, half to even, and return it as a double."""
    return rint(number) + 0.0


def rounded_ratio(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` in whole won, rounded half to even, or 0 unless ``count`` is positive."""
    return when(count > 0, round_whole(amount / count)).otherwise(0.0)


def grouped(number: Column | str) -> Column:
    """Format as an integer with thousands separators, rounding half to even: ``1,234``."""
    return replace(format_number(number, 0), lit("-0"), lit("0"))


def ungrouped(number: Column | str) -> Column:
    """Format as an integer without thousands separators, rounding half to even: ``1234``."""
    return _format_number(round_whole(number), "0")


def shortest_decimal(number: Column | str) -> Column:
    """Format as the shortest string with at least one decimal place and no exponent: ``3.0``, ``2.67``."""
    return _format_number(number, "0.0" + "#" * 20)


# --- Dates and times, independent of the system clock and the session time zone ---------------------------------------

SHOP_TIME_ZONE = "+09:00"
STALE_AFTER_DAYS = 2
SECONDS_PER_DAY = 86_400
# 9999-12-31 00:00 UTC. Later values are treated as corrupt.
LAST_EPOCH_SECOND = 253_402_214_400


def time_zone(tz: str) -> tzinfo:
    """Parse a UTC offset such as ``+09:00`` or a region name into a ``tzinfo``."""
    return (
        datetime.strptime(tz, "%z").tzinfo
        if tz.startswith(("+", "-"))
        else ZoneInfo(tz)
    )


def local_date(timestamp: Column | str, tz: str = SHOP_TIME_ZONE) -> Column:
    """Return the date of a timestamp in ``tz``, given as a UTC offset or a region name."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, tz))
    return date_from_unix_date(floor(local_seconds / SECONDS_PER_DAY).cast("int"))


def is_known_time(epoch_seconds: Column) -> Column:
    """Check whether an epoch value is a valid timestamp; the storefront sends 0 when the time is unknown."""
    return epoch_seconds.between(1, LAST_EPOCH_SECOND)


def epoch_to_local_date(epoch_seconds: Column, tz: str = SHOP_TIME_ZONE) -> Column:
    """Convert epoch seconds to a local date, returning null for an unknown time."""
    return local_date(
        timestamp_seconds(when(is_known_time(epoch_seconds), epoch_seconds)), tz
    )


def within_padded_date_range(
    epoch_seconds: Column, start_date: date, end_date: date
) -> Column:
    """Build a date range filter padded to cover every time zone, using literal bounds for predicate pushdown."""
    start, end = (
        (day - date(1970, 1, 1)).days * SECONDS_PER_DAY
        for day in (start_date, end_date)
    )
    return epoch_seconds.between(start - SECONDS_PER_DAY, end + 2 * SECONDS_PER_DAY)


def exact_date(text: Column) -> Column:
    """Parse text that is exactly a valid ``yyyy-MM-dd`` date; otherwise return null."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def leading_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` prefix without time zone conversion; return null if it is not a valid date."""
    return exact_date(F.substring(text, 1, 10))


def spreadsheet_date(text: Column) -> Column:
    """Like :func:`leading_date`, but also accept ``yyyy/MM/dd`` and ``yyyy.MM.dd``."""
    hyphenated = replace(F.substring(text, 1, 10), F.substring(text, 5, 1), lit("-"))
    return when(
        text.rlike(r"\A(?!0000)\d{4}([-/.])\d\d\1\d\d"), hyphenated.try_cast("date")
    )


def iso_day(text: Column | str) -> Column:
    """Extract the date part of an ISO 8601 string without validation; null becomes ``''``."""
    return F.substring(null_to_blank(text), 1, 10)


def iso_minute(text: Column | str) -> Column:
    """Format an ISO 8601 string as ``yyyy-MM-dd HH:mm`` without validation; null becomes ``''``."""
    return replace(F.substring(null_to_blank(text), 1, 16), lit("T"), lit(" "))


def within_date_range(
    day: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether a date is within an inclusive range; either bound may be ``None``."""
    condition = lit(True) if start_date is None else day >= lit(start_date)
    return condition if end_date is None else condition & (day <= lit(end_date))


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return the months since year 0, so subtracting two values gives their difference in calendar months."""
    return year(day) * 12 + month(day) - 1


def month_label(number: Column) -> Column:
    """Format a :func:`month_number` value as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(number / 12), number % 12 + 1)


def calendar_parts(day: Column | str) -> list[Column]:
    """Derive the ``year``, ``month`` and ``yearmonth`` columns; all are null if the date is null."""
    return [
        year(day).alias("year"),
        month(day).alias("month"),
        year_month(day).alias("yearmonth"),
    ]


def report_week_start(report_date: Column) -> Column:
    """Return the start of the reporting week for a report date.

    Reports run the next morning, so Sunday's report falls in a new week and covers only Sunday.
    """
    return date_sub(report_date, weekday(report_date) % 6)


def is_stale(age_days: Column) -> Column:
    """Check whether data has reached the staleness threshold; a null age is not stale."""
    return coalesce(age_days >= STALE_AFTER_DAYS, lit(False))


# --- Strict JSON parsing with an explicit schema ----------------------------------------------------------------------

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_rejected",
}


def parse_object(text: Column, schema: str = "") -> Column:
    """Parse the fields in ``schema`` if the text is exactly one valid JSON object; otherwise return null.

    ``from_json`` stops after the first value and reports type mismatches the same way as syntax errors.
    To detect trailing content, a sentinel is appended that the parser reaches only if nothing else follows
    the object. The few records flagged as corrupt are reparsed to check syntax only; if that passes,
    mismatched fields are null and the rest are kept. Truncated input is skipped before parsing, since
    every parse failure incurs the cost of an exception.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit('{"items":['), text, lit(',{"_end":'), sentinel, lit("}]}"))

    def parse(fields_ddl: str) -> Column:
        item_ddl = ", ".join(filter(None, [fields_ddl, "_end: string"]))
        return from_json(
            wrapped,
            f"items array<struct<{item_ddl}>>, _rejected string",
            _STRICT_JSON_OPTIONS,
        )

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        well_formed = parsed["_rejected"].isNull()
        if schema:
            well_formed |= parse("")["_rejected"].isNull()
        return when(
            (size(items) == 2) & (get(items, 1)["_end"] == sentinel) & well_formed,
            get(items, 0),
        )

    has_valid_ending = reduce(
        or_, (text.endswith(character) for character in "} \t\r\n")
    )
    return when(has_valid_ending, let(parse(schema), extract_if_valid))


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object."""
    return parse_object(text).isNotNull()


def is_empty_object(text: Column) -> Column:
    """Check whether the text is an empty JSON object."""
    return text.rlike(r"\A\{[ \t\r\n]*\}\z")


def encode_list(items: Column | str) -> Column:
    """Serialise an array to JSON without escaping Unicode; null becomes ``[]``."""
    return to_json(null_to_empty_array(items))


def decode_list(text: Column, element_type: str) -> Column:
    """Parse a JSON array, returning an empty array for malformed or non-array input."""
    return null_to_empty_array(
        when(text.rlike(r"\A\s*\["), from_json(text, f"array<{element_type}>"))
    )
