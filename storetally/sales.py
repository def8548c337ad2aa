"""Load the product sales table from spreadsheet exports and refresh it from order extracts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    when,
)

from storetally import xlsx
from storetally.columns import (
    calendar_parts,
    leading_date,
    null_to_blank,
    null_to_zero,
    spreadsheet_date,
    strip,
    whole_part,
)
from storetally.inputs import LINE_FIELDS, oms_schema, table_schema
from storetally.orders import item_fields
from storetally.scaling import (
    join_lookup,
    materialize_if_large,
    repartition_if_needed,
    with_column_evaluated_once,
)
from storetally.shared_sql import EXPORT_LINES, REFRESHED_SALES, STORED_FIELDS
from storetally.storage import CSV_QUOTING, Folder, Warehouse, checkpoint, materialize

log = logging.getLogger(__name__)

# --- Export layouts (current and legacy). Header names vary, so columns are mapped by position ------------------------

LEGACY_FROM_WIDTH = 55
MAX_WIDTH = 59

# Zero-based column positions in exports from the current and legacy platforms.
CURRENT_CELLS = {
    "order_no": 1,
    "status": 2,
    "qty": 16,
    "product": 17,
    "option_name": 18,
    "price": 19,
    "order_date": 36,
}
LEGACY_CELLS = {
    "order_no": 0,
    "status": 13,
    "order_date": 14,
    "product": 19,
    "option_name": 20,
    "price": 21,
    "qty": 22,
}


# --- Reading spreadsheet exports as rows of string cells: (file_id, row_no, file_name, cells) -------------------------

# Pickle the decoder by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)

# Decoding this many compressed bytes takes about a second on one core.
SLOW_FROM_BYTES = 2**20
QUOTED_FIELD = r'\uFEFF?"(?:[^"]++|"")*+"'
MAX_BROADCAST_FILES = 200_000


class NoExports(ValueError):
    """Raised when there are no exports to load, to avoid overwriting the existing table."""


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into rows. A missing or unreadable file yields one row with ``problem`` set.

    Workbooks are not splittable, so parallelism is per file; the format limits a sheet to about
    a million rows. Neither layout uses the other's date column, so both are parsed as dates.
    """
    date_columns = {CURRENT_CELLS["order_date"], LEGACY_CELLS["order_date"]}
    return repartition_if_needed(
        workbooks.select("file_id", "file_name", "workbook"), "file_id", SLOW_FROM_BYTES
    ).mapInArrow(
        partial(xlsx.decode_batches, date_columns=date_columns),
        "file_id bigint, file_name string, row_no bigint, cells array<string>, problem string",
    )


def _read_with_file_ids(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return file contents and a ``file_path`` to ``file_id`` lookup. IDs follow input order, then file name."""
    reader = reader.option("recursiveFileLookup", True)
    existing_paths = [str(path) for path in paths if Folder(spark, path).exists()]
    if missing_paths := [
        str(path) for path in paths if str(path) not in existing_paths
    ]:
        log.warning("skipping exports that do not exist: %s", ", ".join(missing_paths))
    file_uris = (
        uri for path in existing_paths for uri in sorted(reader.load(path).inputFiles())
    )
    files = list(
        dict.fromkeys(urlsplit(uri).netloc + urlsplit(uri).path for uri in file_uris)
    )
    if not files:
        raise NoExports(f"no export found at {', '.join(map(str, paths))}")
    file_ids = spark.createDataFrame(
        [
            (path.lstrip("/"), file_id, unquote(path.rpartition("/")[2]))
            for file_id, path in enumerate(files, 1)
        ],
        "file_path string, file_id bigint, file_name string",
    )
    content = reader.load(existing_paths).select(
        "*",
        regexp_replace("_metadata.file_path", r"\A[^:]*:/+", "").alias("file_path"),
        col("_metadata.file_block_start").alias("block_start"),
    )
    return content, (
        broadcast(file_ids) if len(files) <= MAX_BROADCAST_FILES else file_ids
    )


def read_workbook_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read .xlsx files or directories as ``export_workbooks`` rows. Paths that do not exist are skipped."""
    content, file_ids = _read_with_file_ids(
        spark, spark.read.format("binaryFile"), paths
    )
    return content.join(file_ids, "file_path").select(
        "file_id", "file_name", col("content").alias("workbook")
    )


def read_csv_exports(
    spark: SparkSession, paths: Sequence[str], multi_line: bool = True
) -> DataFrame:
    """Read UTF-8 CSV files or directories as rows of cells. Paths that do not exist are skipped.

    ``row_no`` preserves row order within each file, and ``cells`` has one element per field, including empty
    ones. If no cell contains a line break, pass ``multi_line=False`` to split large files across tasks.
    """
    cell_columns = [f"cell_{position}" for position in range(MAX_WIDTH)]
    reader = spark.read.format("csv").schema(
        ", ".join(f"{name} string" for name in [*cell_columns, "record"])
    )
    options = {
        **CSV_QUOTING,
        "multiLine": multi_line,
        "columnNameOfCorruptRecord": "record",
    }
    content, file_ids = _read_with_file_ids(spark, reader.options(**options), paths)

    # Spark reads both empty and missing fields as null, but keeps the raw record if its width differs from the schema.
    separators = regexp_replace("record", f"{QUOTED_FIELD}|[^,]+", "")
    non_null_positions = (
        when(isnotnull(name), position) for position, name in enumerate(cell_columns, 1)
    )
    width = greatest(
        coalesce(length(separators) + 1, lit(len(cell_columns))), *non_null_positions
    )
    rows = content.select(
        "file_path",
        struct("block_start", monotonically_increasing_id().alias("row")).alias(
            "row_no"
        ),
        F.slice(array(*cell_columns), 1, width).alias("cells"),
    )
    # Materialize to keep row numbers stable and avoid reparsing the CSV downstream.
    return materialize(
        rows.join(file_ids, "file_path").select(
            "file_id", "row_no", "file_name", "cells"
        )
    )


# --- Product codes ----------------------------------------------------------------------------------------------------

# A product code is bracketed and starts with two uppercase letters, as in "Tee [AB12]".
PRODUCT_CODE = r"\[([A-Z]{2}[\p{L}\p{N}_]*)\]"


def product_code(product: Column | str) -> Column:
    """Extract the first code from a product name, or ``''`` if there is none."""
    return regexp_extract(product, PRODUCT_CODE, 1)


# --- Transforming exports and extracts into typed order lines ---------------------------------------------------------

LINE_COLUMNS = [
    "order_no",
    "order_date",
    "product",
    "option_name",
    "qty",
    "price",
    "status",
]
LINE_KEY = ["order_no", "product", "option_name"]
SALES_COLUMNS = [
    "order_no",
    "order_date",
    "year",
    "month",
    "yearmonth",
    "product",
    "product_code",
    "option_name",
    "qty",
    "price",
    "status",
]
# Lineage columns: the source extract and the order's row in it. Both are null for lines loaded from exports.
ORIGIN_COLUMNS = ["extract_id", "seq"]


def detect_file_layouts(rows: DataFrame) -> DataFrame:
    """Return each export's ``header_row``, ``layout`` (inferred from header width), ``data_rows`` and ``valid_rows``.

    The layout is only known after aggregating the whole file, so valid rows are counted for both layouts.
    """

    def count_valid_rows(positions: Mapping[str, int]) -> Column:
        order_date, product = (
            get("cells", positions[name]) for name in ("order_date", "product")
        )
        valid_flag = is_valid_line(spreadsheet_date(order_date), product).cast("int")
        return F.sum(valid_flag) - min_by(valid_flag, "row_no")

    is_legacy = min_by(size("cells"), "row_no") >= LEGACY_FROM_WIDTH
    return rows.groupBy("file_id").agg(
        F.min("row_no").alias("header_row"),
        when(is_legacy, "legacy").otherwise("current").alias("layout"),
        (count("*") - 1).alias("data_rows"),
        when(is_legacy, count_valid_rows(LEGACY_CELLS))
        .otherwise(count_valid_rows(CURRENT_CELLS))
        .alias("valid_rows"),
    )


def normalize_export_columns(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Drop header rows and map both layouts to common column names. Values remain strings."""

    def build_line_struct(positions: Mapping[str, int]) -> Column:
        return struct(
            *(get("cells", positions[name]).alias(name) for name in LINE_COLUMNS)
        )

    projected = rows.select(
        "file_id",
        "row_no",
        build_line_struct(CURRENT_CELLS).alias("current"),
        build_line_struct(LEGACY_CELLS).alias("legacy"),
    )
    with_layout = join_lookup(
        projected,
        materialize_if_large(layouts.drop("valid_rows")),
        ["file_id"],
        "row_no",
        frequency="data_rows",
    )
    data_rows = with_layout.filter(col("row_no") != col("header_row"))
    line = when(col("layout") == "legacy", col("legacy")).otherwise(col("current"))
    return data_rows.withColumn("line", line).select("file_id", "row_no", "line.*")


def coerce_sales_types(lines: DataFrame) -> DataFrame:
    """Cast string columns to their target types. Unparseable dates become null, quantities 1 and prices 0."""
    with_date = with_column_evaluated_once(
        lines, "order_date", spreadsheet_date(col("order_date"))
    )
    return with_column_evaluated_once(
        with_date, "product", strip("product")
    ).withColumns(
        {
            "option_name": null_to_blank("option_name"),
            "qty": coalesce(whole_part(col("qty")), lit(1)),
            "price": null_to_zero(whole_part(col("price"))),
            "status": null_to_blank("status"),
        }
    )


def parse_export_lines(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse export data rows into typed, unfiltered lines. ``layouts`` comes from :func:`detect_file_layouts`."""
    return coerce_sales_types(normalize_export_columns(rows, layouts))


def is_valid_line(order_date: Column, product: Column) -> Column:
    """Check that a line's date and product are non-null. An empty product name is valid."""
    return order_date.isNotNull() & product.isNotNull()


def deduplicate_sales_lines(lines: DataFrame) -> DataFrame:
    """Keep the first valid line per order, product and option. Where exports overlap, earlier files take precedence."""
    valid_lines = lines.filter(is_valid_line(col("order_date"), col("product")))
    first_line = F.min(
        struct("file_id", "row_no", *lines.drop("file_id", "row_no", *LINE_KEY).columns)
    )
    return (
        valid_lines.groupBy(*LINE_KEY)
        .agg(first_line.alias("first"))
        .select(*LINE_KEY, "first.*")
    )


def clean_sales_exports(rows: DataFrame) -> DataFrame:
    """Return cleaned, deduplicated order lines from spreadsheet exports."""
    return deduplicate_sales_lines(
        parse_export_lines(rows, detect_file_layouts(rows))
    ).select(*LINE_COLUMNS)


def build_load_audit(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Count invalid, duplicate and kept lines per file, and add a total row with a null ``file_id``."""
    deduplicated = deduplicate_sales_lines(
        lines.select("file_id", "row_no", *LINE_KEY, "order_date")
    )
    file_stats = deduplicated.groupBy("file_id").agg(
        count("*").alias("kept"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    data_rows = col("data_rows")
    valid_rows = col("valid_rows")
    kept_rows = null_to_zero("kept")
    counts = {
        "data_rows": data_rows,
        "invalid_rows": data_rows - valid_rows,
        "duplicate_rows": valid_rows - kept_rows,
        "kept_rows": kept_rows,
    }
    audit = layouts.join(file_stats, "file_id", "left").withColumns(counts)
    audit = checkpoint(
        audit.select("file_id", "layout", *counts, "first_date", "last_date")
    )
    total_row = audit.agg(
        *(null_to_zero(F.sum(name)).alias(name) for name in counts),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return audit.unionByName(total_row, allowMissingColumns=True)


def to_product_sales(lines: DataFrame) -> DataFrame:
    """Conform lines to the ``product_sales`` schema by adding date parts, product code and lineage columns."""
    origin_defaults = (
        lit(None).cast("bigint").alias(name)
        for name in ORIGIN_COLUMNS
        if name not in lines.columns
    )
    enriched = lines.select(
        "*",
        *calendar_parts("order_date"),
        product_code("product").alias("product_code"),
        *origin_defaults,
    )
    return enriched.select(*SALES_COLUMNS, *ORIGIN_COLUMNS)


def oms_lines_to_sales(orders: DataFrame) -> DataFrame:
    """Flatten extracted orders into one ``product_sales`` row per item. Invalid dates become null.

    Orders staged from responses are identified by ``row_id``, because ``seq`` restarts with each staging run.
    """
    if "row_id" in orders.columns:
        orders = orders.withColumn("seq", coalesce("row_id", "seq"))
    normalized = orders.withColumns(
        {
            "order_date": leading_date("order_date"),
            "status": null_to_blank("section_status_cd"),
        }
    )
    sections = normalized.withColumn(
        "items", explode("order_section_list.order_section_item_list")
    )
    return to_product_sales(
        sections.withColumn("item", explode("items")).select(
            "*", *item_fields(col("item"))
        )
    )


def get_latest_extract_ids(lines: DataFrame) -> DataFrame:
    """Return the highest ``extract_id`` per ``order_date``. Null dates form their own group."""
    return (
        lines.filter(isnotnull("extract_id"))
        .groupBy("order_date")
        .agg(F.max("extract_id").alias("extract_id"))
    )


def merge_extracts(
    stored: DataFrame, incoming: DataFrame, latest_extract_ids: DataFrame | None = None
) -> DataFrame:
    """Merge incoming lines into stored lines, keeping the latest extract for each date.

    Lines without a status or date are never replaced. Extract rows that are already stored are skipped, and an
    older extract never overwrites a newer one, so the merge is idempotent and handles out-of-order or partial extracts.
    Pass ``latest_extract_ids`` to reuse the result of :func:`get_latest_extract_ids` for ``incoming``.
    """
    incoming_ids = (
        get_latest_extract_ids(incoming)
        if latest_extract_ids is None
        else latest_extract_ids
    )
    latest_by_date = get_latest_extract_ids(
        stored.select(*incoming_ids.columns).union(incoming_ids)
    ).withColumnRenamed("extract_id", "newest")
    lines = stored.unionByName(incoming.join(stored, ORIGIN_COLUMNS, "left_anti"))
    should_keep = (
        col("extract_id").eqNullSafe(col("newest"))
        | col("newest").isNull()
        | (null_to_blank("status") == "")
    )
    # One row per calendar day, so safe to broadcast.
    return (
        lines.join(broadcast(latest_by_date), "order_date", "left")
        .filter(should_keep)
        .select(*stored.columns)
    )


# --- Table reads and writes -------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class LoadResult:
    """Row counts for a load: all data rows, valid rows (with a date and product), duplicates dropped and rows stored."""

    merged: int
    valid: int
    duplicates: int
    stored: int


def read_product_sales(warehouse: Warehouse, year: int | None = None) -> DataFrame:
    """Read ``product_sales`` without its lineage columns, optionally pruning to one year's partitions."""
    table = warehouse["product_sales"]
    lines = (
        table.read_between(date(year, 1, 1), date(year, 12, 31))
        if year
        else table.read()
    )
    return lines.select(*SALES_COLUMNS)


def overwrite_product_sales(lines: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the ``product_sales`` table with the given order lines."""
    warehouse["product_sales"].replace(to_product_sales(lines))


def load_exports(rows: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Overwrite ``product_sales`` with cleaned export lines. Raises ``NoExports`` if there are no exports."""
    return _load_export_rows(
        rows, materialize(detect_file_layouts(rows).drop("valid_rows")), warehouse
    )


def load_workbooks(workbooks: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Decode raw .xlsx files and load them as in :func:`load_exports`. Raises ``NoExports`` if none is readable.

    Writes each file's layout and row counts, or the reason it was skipped, to ``workbook_report``.
    """
    decoded = materialize(decode_workbooks(workbooks))
    rows = decoded.filter(col("problem").isNull())
    layouts = materialize(detect_file_layouts(rows))
    file_statuses = decoded.select("file_id", "file_name", "problem").distinct()
    report = warehouse["workbook_report"]
    report.replace(file_statuses.join(layouts.drop("header_row"), "file_id", "left"))
    if skipped_count := report.read().filter(isnotnull("problem")).count():
        log.warning(
            "%d workbooks are missing or unreadable; workbook_report lists them",
            skipped_count,
        )
    return _load_export_rows(rows, layouts, warehouse)


def _load_export_rows(
    rows: DataFrame, layouts: DataFrame, warehouse: Warehouse
) -> LoadResult:
    file_count, row_count = layouts.agg(count("*"), F.sum("data_rows")).first()
    if not file_count:
        raise NoExports("there is no readable export to load")
    # Count valid lines with an Observation during the write so that cells are parsed only once.
    observation = Observation()
    is_valid = is_valid_line(col("order_date"), col("product"))
    lines = parse_export_lines(rows, layouts).observe(
        observation, count_if(is_valid).alias("valid")
    )
    overwrite_product_sales(deduplicate_sales_lines(lines), warehouse)
    stored_count = read_product_sales(warehouse).count()
    valid_count = observation.get["valid"] if stored_count else 0
    result = LoadResult(
        row_count, valid_count, valid_count - stored_count, stored_count
    )
    log.info("%s", result)
    return result


def refresh_sales(extracts: DataFrame, warehouse: Warehouse) -> None:
    """Merge order extracts into ``product_sales``, rewriting only the lines for the extracted dates."""
    table = warehouse["product_sales"]
    lines = materialize(oms_lines_to_sales(extracts))
    if not table.exists():
        table.replace(lines.limit(0))
    latest_extract_ids = checkpoint(get_latest_extract_ids(lines))
    table.revise(
        latest_extract_ids,
        lambda stored: merge_extracts(stored, lines, latest_extract_ids),
    )


# --- Named queries ----------------------------------------------------------------------------------------------------


def sales_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spreadsheet exports of both layouts into one cleaned, deduplicated sales table.

    Returns the stored table, with one row per order, product and option. Where exports overlap, the first line is kept.
    """
    warehouse = Warehouse.temporary(spark)
    export_rows = spark.read.schema(table_schema("export_rows")).parquet(
        f"{data_dir}/export_rows.parquet"
    )
    load_exports(export_rows, warehouse)
    return read_product_sales(warehouse)


def sales_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw .xlsx exports into the sales table, skipping unreadable files.

    Returns one row per order, product and option, using the same rules as :func:`sales_export_load`.
    """
    warehouse = Warehouse.temporary(spark)
    workbooks = spark.read.schema(table_schema("export_workbooks")).parquet(
        f"{data_dir}/export_workbooks.parquet"
    )
    load_workbooks(workbooks, warehouse)
    return read_product_sales(warehouse)


def sales_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate and kept export rows, per file and overall.

    Returns one row per file and a total with a null ``file_id``. Duplicates count toward the file they were dropped from.
    """
    rows = spark.read.schema(table_schema("export_rows")).parquet(
        f"{data_dir}/export_rows.parquet"
    )
    layouts = materialize(detect_file_layouts(rows))
    return build_load_audit(parse_export_lines(rows, layouts), layouts)


def sales_refresh_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales table and refresh each extracted date from its latest extract.

    Returns the refreshed table. Dates are re-extracted because statuses keep changing for days after an order.
    Lines without a status or date are never replaced.
    """
    warehouse = Warehouse.temporary(spark)
    stored_sales = spark.read.schema(table_schema("stored_sales")).parquet(
        f"{data_dir}/stored_sales.parquet"
    )
    overwrite_product_sales(stored_sales, warehouse)
    oms_orders = spark.read.schema(oms_schema(LINE_FIELDS)).parquet(
        f"{data_dir}/oms_orders.parquet"
    )
    refresh_sales(oms_orders, warehouse)
    return read_product_sales(warehouse)


# --- DuckDB reference queries that the tests compare against ----------------------------------------------------------

SALES_EXPORT_LOAD = f"WITH {EXPORT_LINES} SELECT {STORED_FIELDS} FROM lines"

SALES_LOAD_AUDIT = f"""
WITH {EXPORT_LINES}
SELECT file_id, CASE WHEN grouping(file_id) = 0 THEN if(bool_or(legacy), 'legacy', 'current') END AS layout,
    count(row_no) AS data_rows, count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (valid AND NOT kept) AS duplicate_rows, count(*) FILTER (kept) AS kept_rows,
    min(order_date) FILTER (kept) AS first_date, max(order_date) FILTER (kept) AS last_date
FROM files LEFT JOIN judged USING (file_id) GROUP BY ROLLUP (file_id)"""

SALES_REFRESH_BY_DATE = f"WITH {REFRESHED_SALES} SELECT {STORED_FIELDS} FROM refreshed"
